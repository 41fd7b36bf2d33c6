-- Record low and high of every station and element: value, earliest day and number of days reaching it.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
), per_day AS (
  SELECT staid, element, obs_date, MIN(value) AS lo, MAX(value) AS hi
  FROM parsed WHERE quality = 0 AND value IS NOT NULL AND value <> -9999 AND obs_date IS NOT NULL
  GROUP BY staid, element, obs_date
), marked AS (
  SELECT *, MIN(lo) OVER (PARTITION BY staid, element) AS low, MAX(hi) OVER (PARTITION BY staid, element) AS high
  FROM per_day
)
SELECT staid, element,
       CAST(MIN(low) AS DOUBLE) / 10 AS low_c,
       MIN(obs_date) FILTER (WHERE lo = low) AS low_date,
       CAST(COUNT(*) FILTER (WHERE lo = low) AS INTEGER) AS low_count,
       CAST(MIN(high) AS DOUBLE) / 10 AS high_c,
       MIN(obs_date) FILTER (WHERE hi = high) AS high_date,
       CAST(COUNT(*) FILTER (WHERE hi = high) AS INTEGER) AS high_count
FROM marked GROUP BY staid, element

-- Runs of three or more consecutive days with a TX day value of 30 degrees or more.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
), days AS (
  SELECT staid, element, obs_date,
         CAST(SUM(value) AS DOUBLE) / COUNT(*) / 10 AS temp_c,
         CAST(floor(CAST(SUM(value) AS DOUBLE) * 1000000 / COUNT(*) + 0.5) AS BIGINT) AS day_fixed
  FROM parsed
  WHERE quality = 0 AND value IS NOT NULL AND value <> -9999 AND obs_date IS NOT NULL
  GROUP BY staid, element, obs_date
), hot AS (
  SELECT staid, obs_date, temp_c, day_fixed,
         (obs_date - DATE '1970-01-01') - row_number() OVER (PARTITION BY staid ORDER BY obs_date) AS run
  FROM days WHERE element = 'TX' AND temp_c >= 30.0
)
SELECT staid, MIN(obs_date) AS start_date, MAX(obs_date) AS end_date, CAST(COUNT(*) AS INTEGER) AS days,
       MAX(temp_c) AS peak_c, CAST(SUM(day_fixed) AS DOUBLE) / COUNT(*) / 10000000 AS mean_c
FROM hot GROUP BY staid, run HAVING COUNT(*) >= 3

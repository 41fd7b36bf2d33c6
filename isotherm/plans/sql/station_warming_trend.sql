-- Least-squares slope per decade of annual means per station and element, with the fit at 2000, from exact sums.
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
), annual AS (
  SELECT staid, element, year(obs_date) AS year, CAST(SUM(day_fixed) AS DOUBLE) / COUNT(*) / 10000000 AS annual_mean
  FROM days GROUP BY staid, element, year(obs_date) HAVING COUNT(*) >= 300
)
SELECT staid, element,
       CASE WHEN den <> 0 THEN num / den / 1000000000 END * 10 AS slope_per_decade,
       CAST(CAST(sy AS VARCHAR) AS DOUBLE) / n / 1000000000 + CASE WHEN den <> 0 THEN num / den / 1000000000 END * (2000.0 - CAST(sx AS DOUBLE) / n) AS intercept_c,
       CAST(n AS INTEGER) AS n_years, first_year, last_year
FROM (
  SELECT staid, element, COUNT(*) AS n, MIN(year) AS first_year, MAX(year) AS last_year,
         SUM(CAST(year AS HUGEINT)) AS sx,
         SUM(CAST(floor(annual_mean * 1000000000 + 0.5) AS HUGEINT)) AS sy,
         CAST(CAST(CAST(COUNT(*) AS HUGEINT) * SUM(CAST(year AS HUGEINT) * CAST(floor(annual_mean * 1000000000 + 0.5) AS HUGEINT))
              - SUM(CAST(year AS HUGEINT)) * SUM(CAST(floor(annual_mean * 1000000000 + 0.5) AS HUGEINT)) AS VARCHAR) AS DOUBLE) AS num,
         CAST(CAST(CAST(COUNT(*) AS HUGEINT) * SUM(CAST(year AS HUGEINT) * CAST(year AS HUGEINT))
              - SUM(CAST(year AS HUGEINT)) * SUM(CAST(year AS HUGEINT)) AS VARCHAR) AS DOUBLE) AS den
  FROM annual GROUP BY staid, element
) WHERE n >= 10

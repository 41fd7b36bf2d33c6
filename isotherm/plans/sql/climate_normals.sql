-- Monthly 1991-2020 normals per station and element: months with 20 days, normals with 10 years.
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
), monthly AS (
  SELECT staid, element, year(obs_date) AS year, month(obs_date) AS month,
         CAST(SUM(day_fixed) AS DOUBLE) / COUNT(*) / 10000000 AS temp_c, COUNT(*) AS days
  FROM days GROUP BY staid, element, year(obs_date), month(obs_date)
), normals AS (
  SELECT staid, element, month,
         CAST(CAST(SUM(CAST(floor(temp_c * 1000000000 + 0.5) AS HUGEINT)) AS VARCHAR) AS DOUBLE) / COUNT(*) / 1000000000 AS normal_c,
         CAST(COUNT(*) AS INTEGER) AS years,
         CASE WHEN COUNT(*) > 1 THEN sqrt(CAST(CAST(CAST(COUNT(*) AS HUGEINT) * SUM(CAST(floor(temp_c * 1000000000 + 0.5) AS HUGEINT) * CAST(floor(temp_c * 1000000000 + 0.5) AS HUGEINT)) - SUM(CAST(floor(temp_c * 1000000000 + 0.5) AS HUGEINT)) * SUM(CAST(floor(temp_c * 1000000000 + 0.5) AS HUGEINT)) AS VARCHAR) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * (CAST(COUNT(*) AS DOUBLE) - 1))) / 1000000000 END AS stddev_c
  FROM monthly WHERE year BETWEEN 1991 AND 2020 AND days >= 20
  GROUP BY staid, element, month HAVING COUNT(*) >= 10
)
SELECT staid, element, month, normal_c, years, stddev_c FROM normals

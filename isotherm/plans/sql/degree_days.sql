-- Yearly growing (base 5) and heating (base 18) degree days per station from TG day values.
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
)
SELECT staid, year(obs_date) AS year,
       CAST(CAST(SUM(CAST(floor(greatest(temp_c - 5.0, 0.0) * 1000000000 + 0.5) AS HUGEINT)) AS VARCHAR) AS DOUBLE) / 1000000000 AS gdd,
       CAST(CAST(SUM(CAST(floor(greatest(18.0 - temp_c, 0.0) * 1000000000 + 0.5) AS HUGEINT)) AS VARCHAR) AS DOUBLE) / 1000000000 AS hdd,
       CAST(COUNT(*) AS INTEGER) AS days
FROM days WHERE element = 'TG'
GROUP BY staid, year(obs_date)

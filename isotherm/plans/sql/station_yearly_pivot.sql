-- Annual means of TN, TG and TX side by side per station and year (years with 300 days).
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
SELECT staid, year,
       MAX(CASE WHEN element = 'TN' THEN annual_mean END) AS tn,
       MAX(CASE WHEN element = 'TG' THEN annual_mean END) AS tg,
       MAX(CASE WHEN element = 'TX' THEN annual_mean END) AS tx
FROM annual WHERE element IN ('TN', 'TG', 'TX') GROUP BY staid, year
HAVING tn IS NOT NULL OR tg IS NOT NULL OR tx IS NOT NULL

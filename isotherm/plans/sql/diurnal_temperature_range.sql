-- Mean of TX minus TN over days having both, per station and month.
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
), per_day AS (
  SELECT staid, obs_date,
         MAX(CASE WHEN element = 'TN' THEN day_fixed END) AS tn_fixed,
         MAX(CASE WHEN element = 'TX' THEN day_fixed END) AS tx_fixed
  FROM days WHERE element IN ('TN', 'TX') GROUP BY staid, obs_date
)
SELECT staid, year(obs_date) AS year, month(obs_date) AS month,
       CAST(SUM(tx_fixed - tn_fixed) AS DOUBLE) / COUNT(*) / 10000000 AS dtr_c,
       CAST(COUNT(*) AS INTEGER) AS days
FROM per_day WHERE tn_fixed IS NOT NULL AND tx_fixed IS NOT NULL
GROUP BY staid, year(obs_date), month(obs_date)

-- Station-days whose TN, TG and TX day values contradict each other, one row per broken rule.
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
         MAX(CASE WHEN element = 'TN' THEN temp_c END) AS tn,
         MAX(CASE WHEN element = 'TG' THEN temp_c END) AS tg,
         MAX(CASE WHEN element = 'TX' THEN temp_c END) AS tx,
         MAX(CASE WHEN element = 'TN' THEN day_fixed END) AS tnf,
         MAX(CASE WHEN element = 'TG' THEN day_fixed END) AS tgf,
         MAX(CASE WHEN element = 'TX' THEN day_fixed END) AS txf
  FROM days GROUP BY staid, obs_date
)
SELECT staid, obs_date, 'tn_above_tx' AS issue, tn, tg, tx FROM per_day WHERE tnf > txf
UNION ALL
SELECT staid, obs_date, 'tg_below_tn', tn, tg, tx FROM per_day WHERE tgf < tnf
UNION ALL
SELECT staid, obs_date, 'tg_above_tx', tn, tg, tx FROM per_day WHERE tgf > txf

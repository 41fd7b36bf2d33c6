-- Yearly frost days, icing days, summer days and tropical nights per station; NULL without the element.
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
       CAST(CASE WHEN COUNT(*) FILTER (WHERE element = 'TN') > 0 THEN COUNT(*) FILTER (WHERE element = 'TN' AND temp_c < 0) END AS INTEGER) AS frost_days,
       CAST(CASE WHEN COUNT(*) FILTER (WHERE element = 'TX') > 0 THEN COUNT(*) FILTER (WHERE element = 'TX' AND temp_c < 0) END AS INTEGER) AS icing_days,
       CAST(CASE WHEN COUNT(*) FILTER (WHERE element = 'TX') > 0 THEN COUNT(*) FILTER (WHERE element = 'TX' AND temp_c > 25) END AS INTEGER) AS summer_days,
       CAST(CASE WHEN COUNT(*) FILTER (WHERE element = 'TN') > 0 THEN COUNT(*) FILTER (WHERE element = 'TN' AND temp_c > 20) END AS INTEGER) AS tropical_nights,
       CAST(COUNT(*) FILTER (WHERE element = 'TN') AS INTEGER) AS tn_days,
       CAST(COUNT(*) FILTER (WHERE element = 'TX') AS INTEGER) AS tx_days
FROM days WHERE element IN ('TN', 'TX')
GROUP BY staid, year(obs_date)

-- The ten hottest days of every station by TX day value, competition-ranked with ties kept.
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
), ranked AS (
  SELECT staid, obs_date, temp_c AS tx_c, CAST(rank() OVER (PARTITION BY staid ORDER BY temp_c DESC) AS INTEGER) AS rank
  FROM days WHERE element = 'TX'
)
SELECT * FROM ranked WHERE rank <= 10

-- Mean day value per station, element and decade, with the share of the decade's days covered.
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
SELECT staid, element, CAST(floor(year(obs_date) / 10) * 10 AS INTEGER) AS decade,
       CAST(SUM(day_fixed) AS DOUBLE) / COUNT(*) / 10000000 AS temp_c,
       CAST(COUNT(*) AS INTEGER) AS days,
       COUNT(*) / (make_date(CAST(floor(year(obs_date) / 10) * 10 + 10 AS BIGINT), 1, 1) - make_date(CAST(floor(year(obs_date) / 10) * 10 AS BIGINT), 1, 1)) AS coverage
FROM days GROUP BY staid, element, floor(year(obs_date) / 10)

-- TG day values that differ by 10 degrees or more from the previous calendar day's value.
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
), tg AS (
  SELECT staid, obs_date, temp_c AS tg_c,
         day_fixed - lag(day_fixed) OVER (PARTITION BY staid ORDER BY obs_date) AS step,
         lag(temp_c) OVER (PARTITION BY staid ORDER BY obs_date) AS prev_c,
         lag(obs_date) OVER (PARTITION BY staid ORDER BY obs_date) AS prev_date
  FROM days WHERE element = 'TG'
)
SELECT staid, obs_date, prev_c, tg_c, tg_c - prev_c AS jump_c
FROM tg WHERE prev_date + 1 = obs_date AND abs(step) >= 100000000

-- Rows, distinct stations and late rows per one-hour delivery window (UTC).
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
)
SELECT time_bucket(INTERVAL 1 HOUR, loaded_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, loaded_at) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS rows, COUNT(DISTINCT staid) AS stations,
       COUNT(*) FILTER (WHERE obs_date IS NOT NULL
                        AND epoch(loaded_at) - (CAST(obs_date - DATE '1970-01-01' AS BIGINT) + 1) * 86400 > 7 * 86400) AS late_rows
FROM parsed GROUP BY time_bucket(INTERVAL 1 HOUR, loaded_at)

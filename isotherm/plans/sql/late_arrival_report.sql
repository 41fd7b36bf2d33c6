-- Rows dated 2024-01-01 or later that arrived more than seven whole days after their day ended (UTC).
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
), delays AS (
  SELECT staid, souid, element, obs_date, loaded_at,
         CAST(floor((epoch(loaded_at) - (CAST(obs_date - DATE '1970-01-01' AS BIGINT) + 1) * 86400) / 86400) AS INTEGER) AS delay_days
  FROM parsed WHERE obs_date >= DATE '2024-01-01'
)
SELECT * FROM delays WHERE delay_days > 7

-- Runs of calendar days without any row inside each station-element series.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
), days AS (
  SELECT DISTINCT staid, element, obs_date FROM parsed WHERE obs_date IS NOT NULL
), stepped AS (
  SELECT staid, element, obs_date, lag(obs_date) OVER (PARTITION BY staid, element ORDER BY obs_date) AS prev
  FROM days
)
SELECT staid, element, prev + 1 AS gap_start, obs_date - 1 AS gap_end, CAST(obs_date - prev - 1 AS INTEGER) AS days
FROM stepped WHERE obs_date - prev > 1

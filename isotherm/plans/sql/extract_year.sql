-- Rows per element and calendar year of their day.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
)
SELECT element, year(obs_date) AS year, COUNT(*) AS rows FROM parsed GROUP BY element, year(obs_date)

-- Rows per element and quality code, with sentinel, NULL-value and bad-date counts.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
)
SELECT element, quality, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE value = -9999) AS sentinel_rows,
       COUNT(*) FILTER (WHERE value IS NULL) AS null_value_rows,
       COUNT(*) FILTER (WHERE obs_date IS NULL) AS bad_date_rows
FROM parsed GROUP BY element, quality

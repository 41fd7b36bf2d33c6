-- Mean of valid readings per station, element and year, with their number and latest delivery.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
)
SELECT staid, element, year(obs_date) AS year, CAST(SUM(value) AS DOUBLE) / COUNT(*) / 10 AS temp_c,
       COUNT(*) AS readings, MAX(loaded_at) AS last_loaded
FROM parsed WHERE quality = 0 AND value IS NOT NULL AND value <> -9999 AND obs_date IS NOT NULL
GROUP BY staid, element, year(obs_date)

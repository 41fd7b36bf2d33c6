-- Rows passing every validation rule, cleaned without imputation.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
)
SELECT staid, souid, element, obs_date, CAST(NULLIF(value, -9999) AS DOUBLE) / 10 AS temp_c, quality, loaded_at
FROM parsed
WHERE obs_date IS NOT NULL AND quality IN (0, 1, 9) AND value IS NOT NULL
  AND NOT ((value = -9999 AND quality <> 9) OR (quality = 9 AND value <> -9999))
  AND NOT (value <> -9999 AND (value < -900 OR value > 600))

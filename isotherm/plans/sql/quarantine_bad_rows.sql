-- Raw rows breaking a validation rule, with the first rule broken.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
), checked AS (
  SELECT staid, souid, element, date, value, quality, loaded_at,
         CASE WHEN obs_date IS NULL THEN 'bad_date'
              WHEN quality IS NULL OR quality NOT IN (0, 1, 9) THEN 'bad_quality'
              WHEN value IS NULL THEN 'null_value'
              WHEN (value = -9999 AND quality <> 9) OR (quality = 9 AND value <> -9999) THEN 'flag_mismatch'
              WHEN value <> -9999 AND (value < -900 OR value > 600) THEN 'out_of_range' END AS reason
  FROM parsed
)
SELECT * FROM checked WHERE reason IS NOT NULL

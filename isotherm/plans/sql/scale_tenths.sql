-- Raw values in degrees; the sentinel stays missing.
SELECT element, staid, souid, date, CAST(NULLIF(value, -9999) AS DOUBLE) / 10 AS temp_c FROM daily_temp

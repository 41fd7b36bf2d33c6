-- Raw rows with the missing sentinel as NULL.
SELECT element, staid, souid, date, NULLIF(value, -9999) AS value, quality FROM daily_temp

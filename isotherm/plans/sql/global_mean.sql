-- The gap fill of every element in degrees.
SELECT element, CASE WHEN COUNT(NULLIF(value, -9999)) > 0
                     THEN CAST(SUM(NULLIF(value, -9999)) AS DOUBLE) / COUNT(NULLIF(value, -9999)) END / 10.0 AS fill_c
FROM daily_temp GROUP BY element

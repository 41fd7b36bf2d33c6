-- The labelled top-five summary as read back from its CSV file.
WITH fills AS (
  SELECT element, CAST(SUM(NULLIF(value, -9999)) AS DOUBLE) / COUNT(NULLIF(value, -9999)) AS fill
  FROM daily_temp GROUP BY element
), cleaned AS (
  SELECT d.element, d.staid, d.souid,
         CASE WHEN strftime(try_strptime(CAST(d.date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(d.date AS VARCHAR)
              THEN CAST(try_strptime(CAST(d.date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date,
         CASE WHEN NULLIF(d.value, -9999) IS NOT NULL THEN CAST(d.value AS DOUBLE) / 10 ELSE f.fill / 10 END AS temp_c,
         d.quality, NULLIF(d.value, -9999) AS value_tenths
  FROM daily_temp d LEFT JOIN fills f ON d.element = f.element
), spread AS (
  SELECT staid, MIN(CASE WHEN element = 'TN' THEN temp_c END) AS min_temp, MAX(CASE WHEN element = 'TX' THEN temp_c END) AS max_temp
  FROM cleaned WHERE quality = 0 AND temp_c IS NOT NULL AND element IN ('TN', 'TX') GROUP BY staid
)
SELECT staid AS "Station ID", min_temp AS "Minimum Temperature", max_temp AS "Maximum Temperature", max_temp - min_temp AS "Temperature Change"
FROM spread WHERE min_temp IS NOT NULL AND max_temp IS NOT NULL
ORDER BY round(max_temp - min_temp, 6) DESC, staid LIMIT 5

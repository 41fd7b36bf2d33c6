-- Every station with a valid TN and TX, ranked by record high minus record low.
WITH fills AS (
  SELECT element, CAST(SUM(NULLIF(value, -9999)) AS DOUBLE) / COUNT(NULLIF(value, -9999)) AS fill
  FROM daily_temp GROUP BY element
), cleaned AS (
  SELECT d.element, d.staid, d.quality,
         CASE WHEN NULLIF(d.value, -9999) IS NOT NULL THEN CAST(d.value AS DOUBLE) / 10 ELSE f.fill / 10 END AS temp_c
  FROM daily_temp d LEFT JOIN fills f ON d.element = f.element
), spread AS (
  SELECT staid,
         MIN(CASE WHEN element = 'TN' THEN temp_c END) AS min_temp,
         MAX(CASE WHEN element = 'TX' THEN temp_c END) AS max_temp
  FROM cleaned WHERE quality = 0 AND temp_c IS NOT NULL AND element IN ('TN', 'TX')
  GROUP BY staid
)
SELECT CAST(row_number() OVER (ORDER BY round(max_temp - min_temp, 6) DESC, staid) AS INTEGER) AS rank,
       staid, min_temp, max_temp, max_temp - min_temp AS temp_change
FROM spread WHERE min_temp IS NOT NULL AND max_temp IS NOT NULL

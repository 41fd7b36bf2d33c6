-- Countries ranked by the widest station spread found in them.
WITH fills AS (
  SELECT element, CAST(SUM(NULLIF(value, -9999)) AS DOUBLE) / COUNT(NULLIF(value, -9999)) AS fill
  FROM daily_temp GROUP BY element
), cleaned AS (
  SELECT d.element, d.staid, d.quality,
         CASE WHEN NULLIF(d.value, -9999) IS NOT NULL THEN CAST(d.value AS DOUBLE) / 10 ELSE f.fill / 10 END AS temp_c
  FROM daily_temp d LEFT JOIN fills f ON d.element = f.element
), spread AS (
  SELECT staid, MIN(CASE WHEN element = 'TN' THEN temp_c END) AS min_temp, MAX(CASE WHEN element = 'TX' THEN temp_c END) AS max_temp
  FROM cleaned WHERE quality = 0 AND temp_c IS NOT NULL AND element IN ('TN', 'TX') GROUP BY staid
), ranked AS (
  SELECT s.staid, s.max_temp - s.min_temp AS temp_change, upper(regexp_replace(w.cn, '^\s+|\s+$', '', 'g')) AS country
  FROM spread s JOIN weather_stations w ON s.staid = w.staid
  WHERE s.min_temp IS NOT NULL AND s.max_temp IS NOT NULL
), per_country AS (
  SELECT country, COUNT(*) AS stations, MAX(temp_change) AS max_change,
         arg_max(staid, (temp_change, -staid)) AS top_staid,
         CAST(CAST(SUM(CAST(floor(temp_change * 1000000000 + 0.5) AS HUGEINT)) AS VARCHAR) AS DOUBLE) / COUNT(*) / 1000000000 AS mean_change
  FROM ranked GROUP BY country
)
SELECT CAST(row_number() OVER (ORDER BY round(max_change, 6) DESC, country) AS INTEGER) AS rank,
       country, stations, max_change, top_staid, mean_change
FROM per_country

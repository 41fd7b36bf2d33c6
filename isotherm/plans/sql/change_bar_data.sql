-- Per station, warmest minus coldest yearly TG mean, over all sources and years.
WITH fills AS (
  SELECT element, CAST(SUM(NULLIF(value, -9999)) AS DOUBLE) / COUNT(NULLIF(value, -9999)) AS fill
  FROM daily_temp GROUP BY element
), cleaned AS (
  SELECT d.element, d.staid, d.souid,
         year(CASE WHEN strftime(try_strptime(CAST(d.date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(d.date AS VARCHAR)
              THEN CAST(try_strptime(CAST(d.date AS VARCHAR), '%Y%m%d') AS DATE) END) AS year,
         CASE WHEN NULLIF(d.value, -9999) IS NOT NULL THEN CAST(d.value AS DOUBLE) / 10 ELSE f.fill / 10 END AS temp_c,
         NULLIF(d.value, -9999) AS value_tenths
  FROM daily_temp d LEFT JOIN fills f ON d.element = f.element
), yearly AS (
  SELECT element, staid, souid, year,
         CASE WHEN COUNT(temp_c) > 0 THEN
           (CASE WHEN COUNT(temp_c) - COUNT(value_tenths) > 0
                 THEN COALESCE(SUM(value_tenths), 0) + (COUNT(temp_c) - COUNT(value_tenths)) * (MAX(CASE WHEN value_tenths IS NULL THEN temp_c END) * 10.0)
                 ELSE CAST(COALESCE(SUM(value_tenths), 0) AS DOUBLE) END) / COUNT(temp_c) / 10.0 END AS temp_c
  FROM cleaned GROUP BY element, staid, souid, year
)
SELECT staid, MAX(temp_c) - MIN(temp_c) AS temp_range
FROM yearly WHERE element = 'TG' AND temp_c IS NOT NULL GROUP BY staid

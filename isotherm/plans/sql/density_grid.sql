-- Heat-map points and summed weights per one-degree cell; points without a position are left out.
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
), coords AS (
  SELECT staid,
         CASE WHEN regexp_full_match(la, pat) THEN
           (CASE WHEN regexp_extract(la, pat, 1) IN ('-', 'S', 'W') THEN -1 ELSE 1 END)
           * (CAST(regexp_extract(la, pat, 2) AS DOUBLE) + CAST(regexp_extract(la, pat, 3) AS DOUBLE) / 60.0 + CAST(regexp_extract(la, pat, 4) AS DOUBLE) / 3600.0) END AS lat,
         CASE WHEN regexp_full_match(lo, pat) THEN
           (CASE WHEN regexp_extract(lo, pat, 1) IN ('-', 'S', 'W') THEN -1 ELSE 1 END)
           * (CAST(regexp_extract(lo, pat, 2) AS DOUBLE) + CAST(regexp_extract(lo, pat, 3) AS DOUBLE) / 60.0 + CAST(regexp_extract(lo, pat, 4) AS DOUBLE) / 3600.0) END AS lon
  FROM (SELECT staid, regexp_replace(lat, '^\s+|\s+$', '', 'g') AS la, regexp_replace(lon, '^\s+|\s+$', '', 'g') AS lo,
               '^([+NE\-SW]?)([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?)$' AS pat
        FROM weather_stations)
), ranges AS (
  SELECT staid, MAX(temp_c) - MIN(temp_c) AS temp_range FROM yearly WHERE element = 'TG' GROUP BY staid
), points AS (
  SELECT c.lat, c.lon, r.temp_range
  FROM yearly y LEFT JOIN coords c ON y.staid = c.staid LEFT JOIN ranges r ON y.staid = r.staid
  WHERE y.element = 'TG' AND c.lat IS NOT NULL AND c.lon IS NOT NULL
)
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon, COUNT(*) AS points,
       COALESCE(CAST(CAST(SUM(CAST(floor(temp_range * 1000000000 + 0.5) AS HUGEINT)) AS VARCHAR) AS DOUBLE) / 1000000000, 0.0) AS weight
FROM points GROUP BY floor(lat), floor(lon)

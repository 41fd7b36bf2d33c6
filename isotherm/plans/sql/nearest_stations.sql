-- For every located station, its five nearest other stations by great-circle distance.
WITH t AS (
  SELECT staid, regexp_replace(lat, '^\s+|\s+$', '', 'g') AS la, regexp_replace(lon, '^\s+|\s+$', '', 'g') AS lo,
         '^([+NE\-SW]?)([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?)$' AS pat
  FROM weather_stations
), coords AS (
  SELECT staid,
         CASE WHEN regexp_full_match(la, pat) THEN (CASE WHEN regexp_extract(la, pat, 1) IN ('-', 'S', 'W') THEN -1 ELSE 1 END)
           * (CAST(regexp_extract(la, pat, 2) AS DOUBLE) + CAST(regexp_extract(la, pat, 3) AS DOUBLE) / 60.0 + CAST(regexp_extract(la, pat, 4) AS DOUBLE) / 3600.0) END AS lat,
         CASE WHEN regexp_full_match(lo, pat) THEN (CASE WHEN regexp_extract(lo, pat, 1) IN ('-', 'S', 'W') THEN -1 ELSE 1 END)
           * (CAST(regexp_extract(lo, pat, 2) AS DOUBLE) + CAST(regexp_extract(lo, pat, 3) AS DOUBLE) / 60.0 + CAST(regexp_extract(lo, pat, 4) AS DOUBLE) / 3600.0) END AS lon
  FROM t
), located AS (SELECT * FROM coords WHERE lat IS NOT NULL AND lon IS NOT NULL),
pairs AS (
  SELECT a.staid, b.staid AS neighbour_staid,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km
  FROM located a JOIN located b ON a.staid <> b.staid
), ranked AS (
  SELECT staid, CAST(row_number() OVER (PARTITION BY staid ORDER BY distance_km, neighbour_staid) AS INTEGER) AS neighbour_rank,
         neighbour_staid, distance_km
  FROM pairs
)
SELECT * FROM ranked WHERE neighbour_rank <= 5

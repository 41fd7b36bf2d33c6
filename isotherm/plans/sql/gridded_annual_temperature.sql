-- TG annual means (years with 300 day values) interpolated to one-degree cells by inverse-distance
-- weighting over stations within 300 km of the cell centre, from exact sums on a 1e-15 grid.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
), days AS (
  SELECT staid, element, obs_date,
         CAST(SUM(value) AS DOUBLE) / COUNT(*) / 10 AS temp_c,
         CAST(floor(CAST(SUM(value) AS DOUBLE) * 1000000 / COUNT(*) + 0.5) AS BIGINT) AS day_fixed
  FROM parsed
  WHERE quality = 0 AND value IS NOT NULL AND value <> -9999 AND obs_date IS NOT NULL
  GROUP BY staid, element, obs_date
), annual AS (
  SELECT staid, element, year(obs_date) AS year, CAST(SUM(day_fixed) AS DOUBLE) / COUNT(*) / 10000000 AS annual_mean
  FROM days GROUP BY staid, element, year(obs_date) HAVING COUNT(*) >= 300
),
t AS (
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
cells AS (
  SELECT l.staid, l.lat, l.lon, i.i AS cell_lat, ((j.j + 180) % 360 + 360) % 360 - 180 AS cell_lon
  FROM located l,
       LATERAL (SELECT unnest(range(CAST(floor(l.lat) AS BIGINT) - 4, CAST(floor(l.lat) AS BIGINT) + 5)) AS i) i,
       LATERAL (SELECT unnest(range(CAST(floor(l.lon) AS BIGINT) - 180, CAST(floor(l.lon) AS BIGINT) + 181)) AS j) j
), dist AS (
  SELECT DISTINCT staid, cell_lat, cell_lon,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(cell_lat * 1.0 + 0.5) - radians(lat)) / 2), 2)
              + cos(radians(lat)) * cos(radians(cell_lat * 1.0 + 0.5)) * pow(sin((radians(cell_lon * 1.0 + 0.5) - radians(lon)) / 2), 2)))) AS d
  FROM cells WHERE cell_lat + 0.5 <= 90 AND cell_lat + 0.5 >= -90
), weighted AS (
  SELECT a.year, x.cell_lat, x.cell_lon, a.annual_mean, 1.0 / pow(greatest(x.d, 1.0), 2) AS w
  FROM annual a JOIN dist x ON a.staid = x.staid
  WHERE a.element = 'TG' AND x.d <= 300.0
)
SELECT CAST(year AS INTEGER) AS year, CAST(cell_lat AS INTEGER) AS cell_lat, CAST(cell_lon AS INTEGER) AS cell_lon,
       CAST(CAST(SUM(CAST(floor(w * annual_mean * 1000000000000000 + 0.5) AS HUGEINT)) AS VARCHAR) AS DOUBLE)
       / CAST(CAST(SUM(CAST(floor(w * 1000000000000000 + 0.5) AS HUGEINT)) AS VARCHAR) AS DOUBLE) AS temp_c,
       CAST(COUNT(*) AS INTEGER) AS stations
FROM weighted GROUP BY year, cell_lat, cell_lon

-- Monthly anomalies of mean temperature on a one-degree grid, from stations within 300 km weighted by distance.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM (SELECT * FROM daily_temp UNION ALL SELECT * FROM partner_temp)
), days AS (
  SELECT staid, element, obs_date,
         CAST(SUM(value) AS DOUBLE) / COUNT(*) / 10 AS temp_c,
         CAST(floor(CAST(SUM(value) AS DOUBLE) * 1000000 / COUNT(*) + 0.5) AS BIGINT) AS day_fixed
  FROM parsed
  WHERE quality = 0 AND value IS NOT NULL AND value <> -9999 AND obs_date IS NOT NULL
  GROUP BY staid, element, obs_date
), monthly AS (
  SELECT staid, element, year(obs_date) AS year, month(obs_date) AS month,
         CAST(SUM(day_fixed) AS DOUBLE) / COUNT(*) / 10000000 AS temp_c, COUNT(*) AS days
  FROM days GROUP BY staid, element, year(obs_date), month(obs_date)
), normals AS (
  SELECT staid, element, month,
         CAST(CAST(SUM(CAST(floor(temp_c * 1000000000 + 0.5) AS HUGEINT)) AS VARCHAR) AS DOUBLE) / COUNT(*) / 1000000000 AS normal_c,
         CAST(COUNT(*) AS INTEGER) AS years,
         CASE WHEN COUNT(*) > 1 THEN sqrt(CAST(CAST(CAST(COUNT(*) AS HUGEINT) * SUM(CAST(floor(temp_c * 1000000000 + 0.5) AS HUGEINT) * CAST(floor(temp_c * 1000000000 + 0.5) AS HUGEINT)) - SUM(CAST(floor(temp_c * 1000000000 + 0.5) AS HUGEINT)) * SUM(CAST(floor(temp_c * 1000000000 + 0.5) AS HUGEINT)) AS VARCHAR) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * (CAST(COUNT(*) AS DOUBLE) - 1))) / 1000000000 END AS stddev_c
  FROM monthly WHERE year BETWEEN 1991 AND 2020 AND days >= 20
  GROUP BY staid, element, month HAVING COUNT(*) >= 10
), anomalies AS (
  SELECT m.staid, m.year, m.month, m.temp_c - n.normal_c AS anomaly_c
  FROM monthly m JOIN normals n ON m.staid = n.staid AND m.element = n.element AND m.month = n.month
  WHERE m.element = 'TG' AND m.days >= 20
),
t AS (
  SELECT staid, regexp_replace(lat, '^\s+|\s+$', '', 'g') AS la, regexp_replace(lon, '^\s+|\s+$', '', 'g') AS lo,
         '^([+NE\-SW]?)([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?)$' AS pat
  FROM (SELECT * FROM weather_stations UNION ALL
        SELECT * FROM partner_stations WHERE staid NOT IN (SELECT staid FROM weather_stations))
), coords AS (
  SELECT staid,
         CASE WHEN regexp_full_match(la, pat) THEN (CASE WHEN regexp_extract(la, pat, 1) IN ('-', 'S', 'W') THEN -1 ELSE 1 END)
           * (CAST(regexp_extract(la, pat, 2) AS DOUBLE) + CAST(regexp_extract(la, pat, 3) AS DOUBLE) / 60.0 + CAST(regexp_extract(la, pat, 4) AS DOUBLE) / 3600.0) END AS lat,
         CASE WHEN regexp_full_match(lo, pat) THEN (CASE WHEN regexp_extract(lo, pat, 1) IN ('-', 'S', 'W') THEN -1 ELSE 1 END)
           * (CAST(regexp_extract(lo, pat, 2) AS DOUBLE) + CAST(regexp_extract(lo, pat, 3) AS DOUBLE) / 60.0 + CAST(regexp_extract(lo, pat, 4) AS DOUBLE) / 3600.0) END AS lon
  FROM t
), located AS (SELECT * FROM coords WHERE abs(lat) <= 90 AND abs(lon) <= 180),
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
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(cell_lat AS INTEGER) AS cell_lat, CAST(cell_lon AS INTEGER) AS cell_lon,
       SUM(anomaly_c / pow(greatest(d, 1.0), 2)) / SUM(1 / pow(greatest(d, 1.0), 2)) AS anomaly_c, CAST(COUNT(*) AS INTEGER) AS stations
FROM anomalies a JOIN dist x ON a.staid = x.staid AND x.d <= 300.0
GROUP BY ALL

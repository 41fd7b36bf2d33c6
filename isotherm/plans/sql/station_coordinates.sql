-- The station list with signed decimal-degree coordinates, trimmed names and upper-case countries.
WITH t AS (
  SELECT staid, staname, cn, hght,
         regexp_replace(lat, '^\s+|\s+$', '', 'g') AS la,
         regexp_replace(lon, '^\s+|\s+$', '', 'g') AS lo
  FROM weather_stations
), p AS (
  SELECT *, '^([+NE\-SW]?)([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?)$' AS pat FROM t
)
SELECT staid,
       regexp_replace(staname, '^\s+|\s+$', '', 'g') AS name,
       upper(regexp_replace(cn, '^\s+|\s+$', '', 'g')) AS country,
       CASE WHEN regexp_full_match(la, pat) THEN
         (CASE WHEN regexp_extract(la, pat, 1) IN ('-', 'S', 'W') THEN -1 ELSE 1 END)
         * (CAST(regexp_extract(la, pat, 2) AS DOUBLE) + CAST(regexp_extract(la, pat, 3) AS DOUBLE) / 60.0 + CAST(regexp_extract(la, pat, 4) AS DOUBLE) / 3600.0) END AS lat_deg,
       CASE WHEN regexp_full_match(lo, pat) THEN
         (CASE WHEN regexp_extract(lo, pat, 1) IN ('-', 'S', 'W') THEN -1 ELSE 1 END)
         * (CAST(regexp_extract(lo, pat, 2) AS DOUBLE) + CAST(regexp_extract(lo, pat, 3) AS DOUBLE) / 60.0 + CAST(regexp_extract(lo, pat, 4) AS DOUBLE) / 3600.0) END AS lon_deg,
       NULLIF(hght, -999) AS height_m
FROM p

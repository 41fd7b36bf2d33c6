-- Station coordinates in decimal degrees: signed, and as older charts read them
-- (first character always taken as the direction, only S or W negative).
WITH t AS (
  SELECT staid, regexp_replace(lat, '^\s+|\s+$', '', 'g') AS la, regexp_replace(lon, '^\s+|\s+$', '', 'g') AS lo,
         '^([+NE\-SW]?)([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?)$' AS pat,
         '^([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?)$' AS body
  FROM weather_stations
), m AS (
  SELECT staid, la, lo, pat, body, substr(la, 2) AS la_rest, substr(lo, 2) AS lo_rest,
         TRY_CAST(regexp_extract(la, pat, 2) AS DOUBLE) + TRY_CAST(regexp_extract(la, pat, 3) AS DOUBLE) / 60.0 + TRY_CAST(regexp_extract(la, pat, 4) AS DOUBLE) / 3600.0 AS la_mag,
         TRY_CAST(regexp_extract(lo, pat, 2) AS DOUBLE) + TRY_CAST(regexp_extract(lo, pat, 3) AS DOUBLE) / 60.0 + TRY_CAST(regexp_extract(lo, pat, 4) AS DOUBLE) / 3600.0 AS lo_mag
  FROM t
), u AS (
  SELECT *,
         TRY_CAST(regexp_extract(la_rest, body, 1) AS DOUBLE) + TRY_CAST(regexp_extract(la_rest, body, 2) AS DOUBLE) / 60.0 + TRY_CAST(regexp_extract(la_rest, body, 3) AS DOUBLE) / 3600.0 AS la_umag,
         TRY_CAST(regexp_extract(lo_rest, body, 1) AS DOUBLE) + TRY_CAST(regexp_extract(lo_rest, body, 2) AS DOUBLE) / 60.0 + TRY_CAST(regexp_extract(lo_rest, body, 3) AS DOUBLE) / 3600.0 AS lo_umag
  FROM m
)
SELECT staid,
       CASE WHEN regexp_full_match(la, pat) THEN CASE WHEN regexp_extract(la, pat, 1) IN ('-', 'S', 'W') THEN -la_mag ELSE la_mag END END AS lat_deg,
       CASE WHEN regexp_full_match(lo, pat) THEN CASE WHEN regexp_extract(lo, pat, 1) IN ('-', 'S', 'W') THEN -lo_mag ELSE lo_mag END END AS lon_deg,
       CASE WHEN regexp_full_match(la_rest, body) THEN CASE WHEN substr(la, 1, 1) IN ('S', 'W') THEN -la_umag ELSE la_umag END END AS lat_unsigned,
       CASE WHEN regexp_full_match(lo_rest, body) THEN CASE WHEN substr(lo, 1, 1) IN ('S', 'W') THEN -lo_umag ELSE lo_umag END END AS lon_unsigned
FROM u

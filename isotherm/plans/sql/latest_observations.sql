-- One row per station, source, element and day: latest loaded_at, then highest value, then highest quality.
SELECT staid, souid, element, date, value, quality, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY staid, souid, element, date
                               ORDER BY loaded_at DESC NULLS LAST, value DESC NULLS LAST, quality DESC NULLS LAST) AS rn
  FROM daily_temp WHERE date IS NOT NULL
) WHERE rn = 1

-- Keys delivered with more than one distinct (value, quality) pair, NULL equal to NULL.
WITH versions AS (
  SELECT staid, souid, element, date, value, quality, COUNT(*) AS n, MIN(loaded_at) AS f, MAX(loaded_at) AS l
  FROM daily_temp WHERE date IS NOT NULL GROUP BY ALL
)
SELECT staid, souid, element, date, COUNT(*) AS versions, SUM(n) AS rows, MIN(f) AS first_loaded, MAX(l) AS last_loaded
FROM versions GROUP BY staid, souid, element, date HAVING COUNT(*) > 1

-- Stations of daily_temp missing from the station list: rows, sorted elements and date range.
SELECT staid, COUNT(*) AS rows, list_sort(list_distinct(list(element))) AS elements, MIN(date) AS first_date, MAX(date) AS last_date
FROM daily_temp WHERE staid NOT IN (SELECT staid FROM weather_stations WHERE staid IS NOT NULL)
GROUP BY staid

-- Distinct raw rows that occur at least twice, with their number of copies.
SELECT staid, souid, element, date, value, quality, loaded_at, COUNT(*) AS copies
FROM daily_temp GROUP BY ALL HAVING COUNT(*) >= 2

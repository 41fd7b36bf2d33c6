-- Stations holding at least one percent of all rows, with their exact share.
SELECT staid, share FROM (
  SELECT staid, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM daily_temp GROUP BY staid
) WHERE share >= 0.01

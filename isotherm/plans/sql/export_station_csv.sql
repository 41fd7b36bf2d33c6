-- Every raw row as written to the per-station CSV export, without loaded_at.
SELECT element, staid, souid, date, value, quality FROM daily_temp

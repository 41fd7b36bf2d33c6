-- Station, source and quality as integers.
SELECT element, TRY_CAST(staid AS INTEGER) AS staid, TRY_CAST(souid AS INTEGER) AS souid, quality FROM daily_temp

-- Mean of each element's non-missing raw values in tenths, with present and missing counts.
SELECT element,
       CASE WHEN COUNT(NULLIF(value, -9999)) > 0
            THEN CAST(SUM(NULLIF(value, -9999)) AS DOUBLE) / COUNT(NULLIF(value, -9999)) END AS mean_tenths,
       COUNT(NULLIF(value, -9999)) AS n_values,
       COUNT(*) - COUNT(NULLIF(value, -9999)) AS n_missing
FROM daily_temp
GROUP BY element

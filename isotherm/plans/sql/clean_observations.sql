-- Cleaned observations: sentinel to NULL, gaps filled with the element mean, degrees, strict dates.
WITH fills AS (
  SELECT element, CAST(SUM(NULLIF(value, -9999)) AS DOUBLE) / COUNT(NULLIF(value, -9999)) AS fill
  FROM daily_temp GROUP BY element
)
SELECT d.element, d.staid, d.souid,
       CASE WHEN strftime(try_strptime(CAST(d.date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(d.date AS VARCHAR)
            THEN CAST(try_strptime(CAST(d.date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date,
       CASE WHEN NULLIF(d.value, -9999) IS NOT NULL THEN CAST(d.value AS DOUBLE) / 10 ELSE f.fill / 10 END AS temp_c,
       d.quality,
       NULLIF(d.value, -9999) AS value_tenths
FROM daily_temp d LEFT JOIN fills f ON d.element = f.element

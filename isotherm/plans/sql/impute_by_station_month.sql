-- Cleaning with the station's own element and calendar-month mean as fill, else the element mean.
WITH parsed AS (
  SELECT *, NULLIF(value, -9999) AS v,
         CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
              THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
), station_month AS (
  SELECT staid, element, month(obs_date) AS m, CAST(SUM(v) AS DOUBLE) / COUNT(v) AS sm_fill
  FROM parsed WHERE v IS NOT NULL AND obs_date IS NOT NULL GROUP BY staid, element, month(obs_date)
), fills AS (
  SELECT element, CAST(SUM(v) AS DOUBLE) / COUNT(v) AS fill FROM parsed GROUP BY element
)
SELECT p.element, p.staid, p.souid, p.obs_date,
       CASE WHEN p.v IS NOT NULL THEN CAST(p.v AS DOUBLE) / 10 ELSE COALESCE(sm.sm_fill, f.fill) / 10 END AS temp_c,
       p.quality, p.v AS value_tenths,
       CASE WHEN p.v IS NOT NULL THEN NULL WHEN sm.sm_fill IS NOT NULL THEN 'station_month'
            WHEN f.fill IS NOT NULL THEN 'element' ELSE 'none' END AS fill_level
FROM parsed p
LEFT JOIN station_month sm ON p.staid = sm.staid AND p.element = sm.element AND month(p.obs_date) = sm.m
LEFT JOIN fills f ON p.element = f.element

-- Valid readings more than five sample standard deviations from their station-month mean.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
), valid AS (
  SELECT staid, souid, element, obs_date, value, CAST(value AS DOUBLE) / 10 AS temp_c, month(obs_date) AS m
  FROM parsed WHERE quality = 0 AND value IS NOT NULL AND value <> -9999 AND obs_date IS NOT NULL
), stats AS (
  SELECT staid, element, m, COUNT(*) AS n,
         CAST(SUM(value) AS DOUBLE) / COUNT(*) / 10 AS mean,
         sqrt(CAST(CAST(COUNT(*) * SUM(CAST(value AS HUGEINT) * value) - SUM(CAST(value AS HUGEINT)) * SUM(CAST(value AS HUGEINT)) AS VARCHAR) AS DOUBLE) / (COUNT(*) * (COUNT(*) - 1))) / 10 AS sd
  FROM valid GROUP BY staid, element, m
)
SELECT v.staid, v.souid, v.element, v.obs_date, v.temp_c, (v.temp_c - s.mean) / s.sd AS z
FROM valid v JOIN stats s ON v.staid = s.staid AND v.element = s.element AND v.m = s.m
WHERE s.n >= 30 AND s.sd > 0 AND abs((v.temp_c - s.mean) / s.sd) > 5

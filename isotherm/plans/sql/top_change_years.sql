-- The five years whose network mean of TG annual means changed most from the year before.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
), days AS (
  SELECT staid, element, obs_date,
         CAST(SUM(value) AS DOUBLE) / COUNT(*) / 10 AS temp_c,
         CAST(floor(CAST(SUM(value) AS DOUBLE) * 1000000 / COUNT(*) + 0.5) AS BIGINT) AS day_fixed
  FROM parsed
  WHERE quality = 0 AND value IS NOT NULL AND value <> -9999 AND obs_date IS NOT NULL
  GROUP BY staid, element, obs_date
), annual AS (
  SELECT staid, element, year(obs_date) AS year, CAST(SUM(day_fixed) AS DOUBLE) / COUNT(*) / 10000000 AS annual_mean
  FROM days GROUP BY staid, element, year(obs_date) HAVING COUNT(*) >= 300
), network AS (
  SELECT year, CAST(CAST(SUM(CAST(floor(annual_mean * 1000000000 + 0.5) AS HUGEINT)) AS VARCHAR) AS DOUBLE) / COUNT(*) / 1000000000 AS network_mean,
         COUNT(*) AS stations
  FROM annual WHERE element = 'TG' GROUP BY year
), changes AS (
  SELECT n.year, n.network_mean, n.network_mean - p.network_mean AS change, n.stations
  FROM network n JOIN network p ON p.year = n.year - 1
)
SELECT CAST(row_number() OVER (ORDER BY abs(change) DESC, year) AS INTEGER) AS rank, year, network_mean, change, stations
FROM changes ORDER BY abs(change) DESC, year LIMIT 5

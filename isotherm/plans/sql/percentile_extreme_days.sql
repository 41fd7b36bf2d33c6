-- Yearly share of day values beyond the 10th and 90th percentile of the calendar days around theirs, 1991 to 2020.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM (SELECT * FROM daily_temp UNION ALL SELECT * FROM partner_temp)
), days AS (
  SELECT staid, element, obs_date,
         CAST(SUM(value) AS DOUBLE) / COUNT(*) / 10 AS temp_c,
         CAST(floor(CAST(SUM(value) AS DOUBLE) * 1000000 / COUNT(*) + 0.5) AS BIGINT) AS day_fixed
  FROM parsed
  WHERE quality = 0 AND value IS NOT NULL AND value <> -9999 AND obs_date IS NOT NULL
  GROUP BY staid, element, obs_date
), placed AS (
  SELECT staid, element, year(obs_date) AS year, temp_c,
         dayofyear(make_date(2000, month(obs_date), day(obs_date))) AS day
  FROM days
), limits AS (
  SELECT staid, element, (day - 1 + s.step + 366) % 366 + 1 AS day,
         quantile_cont(temp_c, 0.1) AS low, quantile_cont(temp_c, 0.9) AS high
  FROM placed, (SELECT unnest([-2, -1, 0, 1, 2]) AS step) s
  WHERE year BETWEEN 1991 AND 2020
  GROUP BY ALL HAVING COUNT(*) >= 50
)
SELECT p.staid, p.element, CAST(p.year AS INTEGER) AS year, CAST(COUNT(*) AS INTEGER) AS days,
       COUNT(*) FILTER (p.temp_c > l.high + 0.000001) / COUNT(*) AS warm_share,
       COUNT(*) FILTER (p.temp_c < l.low - 0.000001) / COUNT(*) AS cold_share
FROM placed p JOIN limits l ON p.staid = l.staid AND p.element = l.element AND p.day = l.day
GROUP BY ALL

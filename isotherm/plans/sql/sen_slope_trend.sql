-- Median of all pairwise slopes of annual means (years with 300 day values) and the Mann-Kendall score.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
), days AS (
  SELECT staid, element, obs_date,
         CAST(floor(CAST(SUM(value) AS DOUBLE) * 1000000 / COUNT(*) + 0.5) AS BIGINT) AS day_fixed
  FROM parsed
  WHERE quality = 0 AND value IS NOT NULL AND value <> -9999 AND obs_date IS NOT NULL
  GROUP BY staid, element, obs_date
), annual AS (
  SELECT staid, element, year(obs_date) AS year, CAST(SUM(day_fixed) AS DOUBLE) / COUNT(*) / 10000000 AS annual_mean
  FROM days GROUP BY staid, element, year(obs_date) HAVING COUNT(*) >= 300
), kept AS (
  SELECT * FROM annual WHERE (staid, element) IN (SELECT staid, element FROM annual GROUP BY ALL HAVING COUNT(*) >= 10)
), pairs AS (
  SELECT a.staid, a.element, (b.annual_mean - a.annual_mean) / CAST(b.year - a.year AS DOUBLE) AS slope,
         sign(b.annual_mean - a.annual_mean) AS s
  FROM kept a JOIN kept b ON a.staid = b.staid AND a.element = b.element AND a.year < b.year
), sorted AS (
  SELECT staid, element, list_sort(list(slope)) AS l, SUM(s) AS mk_s FROM pairs GROUP BY staid, element
)
SELECT s.staid, s.element,
       CASE WHEN len(l) % 2 = 1 THEN l[(len(l) + 1) // 2] ELSE (l[len(l) // 2] + l[len(l) // 2 + 1]) / 2 END * 10.0 AS sen_slope_per_decade,
       CAST(mk_s AS BIGINT) AS mk_s,
       CAST(n.n AS INTEGER) AS n_years
FROM sorted s JOIN (SELECT staid, element, COUNT(*) AS n FROM kept GROUP BY ALL) n ON s.staid = n.staid AND s.element = n.element

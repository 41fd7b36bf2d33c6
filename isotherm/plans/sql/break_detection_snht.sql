-- Most likely break in each station's TG annual means (SNHT), from exact sums on a 1e-9 grid.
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
), g AS (
  SELECT staid, year, CAST(floor(annual_mean * 1000000000 + 0.5) AS HUGEINT) AS x FROM annual WHERE element = 'TG'
), s AS (
  SELECT staid, year,
         COUNT(*) OVER (PARTITION BY staid) AS n,
         SUM(x) OVER (PARTITION BY staid) AS total,
         SUM(x * x) OVER (PARTITION BY staid) AS squares,
         row_number() OVER (PARTITION BY staid ORDER BY year) AS k,
         SUM(x) OVER (PARTITION BY staid ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         lead(year) OVER (PARTITION BY staid ORDER BY year) AS next_year
  FROM g
), f AS (
  SELECT *, CAST(CAST(CAST(n AS HUGEINT) * squares - total * total AS VARCHAR) AS DOUBLE) AS spread FROM s
), z AS (
  SELECT staid, n, k, next_year,
         (CAST(cum AS DOUBLE) / k / 1000000000 - CAST(total AS DOUBLE) / n / 1000000000) / (sqrt(spread / (n * (n - 1))) / 1000000000) AS m1,
         (CAST(total - cum AS DOUBLE) / (n - k) / 1000000000 - CAST(total AS DOUBLE) / n / 1000000000) / (sqrt(spread / (n * (n - 1))) / 1000000000) AS m2,
         CAST(total - cum AS DOUBLE) / (n - k) / 1000000000 - CAST(cum AS DOUBLE) / k / 1000000000 AS shift
  FROM f WHERE n >= 20 AND spread > 0 AND k < n
), t AS (
  SELECT staid, n, next_year, k * m1 * m1 + (n - k) * m2 * m2 AS t, shift, k FROM z
)
SELECT staid, CAST(n AS INTEGER) AS n_years, next_year AS break_year, t AS t_max, shift AS shift_c FROM (
  SELECT *, row_number() OVER (PARTITION BY staid ORDER BY t DESC, k) AS pick FROM t
) WHERE pick = 1

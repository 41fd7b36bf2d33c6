-- Span and rows of every source of a station series, and how many other sources' spans intersect it.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
), spans AS (
  SELECT staid, element, souid, MIN(obs_date) AS first_date, MAX(obs_date) AS last_date, COUNT(*) AS rows
  FROM parsed WHERE obs_date IS NOT NULL GROUP BY staid, element, souid
)
SELECT a.staid, a.element, a.souid, a.first_date, a.last_date, a.rows,
       CAST(COUNT(b.souid) AS INTEGER) AS overlaps
FROM spans a LEFT JOIN spans b
  ON a.staid = b.staid AND a.element = b.element AND a.souid <> b.souid
 AND b.first_date <= a.last_date AND b.last_date >= a.first_date
GROUP BY a.staid, a.element, a.souid, a.first_date, a.last_date, a.rows

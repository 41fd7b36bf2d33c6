-- Days whose highest valid TX beat every earlier day of the station, or lowest valid TN fell below every earlier one.
WITH parsed AS (
  SELECT *, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                 THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
  FROM daily_temp
), days AS (
  SELECT staid, element, obs_date,
         CASE WHEN element = 'TX' THEN MAX(value) ELSE -MIN(value) END AS v
  FROM parsed
  WHERE quality = 0 AND value IS NOT NULL AND value <> -9999 AND obs_date IS NOT NULL AND element IN ('TN', 'TX')
  GROUP BY staid, element, obs_date
), marked AS (
  SELECT *, MAX(v) OVER (PARTITION BY staid, element ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM days
)
SELECT staid, element, obs_date,
       v * (CASE WHEN element = 'TX' THEN 1 ELSE -1 END) / 10.0 AS temp_c,
       prev * (CASE WHEN element = 'TX' THEN 1 ELSE -1 END) / 10.0 AS previous_c
FROM marked WHERE prev IS NOT NULL AND v > prev

-- Every distinct day key with its strict calendar date.
SELECT date, CASE WHEN strftime(try_strptime(CAST(date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date AS VARCHAR)
                  THEN CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) END AS obs_date
FROM (SELECT DISTINCT date FROM daily_temp)

WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL)
SELECT userid, CAST(epoch_ms(ts) AS DATE) AS date, sessionid, min(ts) AS start_ts, max(ts) AS end_ts,
  (max(ts) - min(ts)) / 1000.0 AS duration_s
FROM ev GROUP BY 1, 2, 3

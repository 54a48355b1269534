WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
s AS (SELECT userid, CAST(epoch_ms(ts) AS DATE) AS day, sessionid, (max(ts) - min(ts)) / 1000.0 AS dur
      FROM ev GROUP BY 1, 2, 3),
d AS (SELECT userid, day, avg(dur) AS dur FROM s GROUP BY 1, 2)
SELECT userid, avg(dur) AS avg_daily_sess_dur FROM d GROUP BY userid

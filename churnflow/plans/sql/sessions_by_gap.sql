WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
o AS (SELECT userid, ts, lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS prev FROM ev WHERE ts IS NOT NULL),
g AS (SELECT userid, count(*) FILTER (WHERE prev IS NULL OR ts - prev > 1800000) AS gap_sessions,
        count(*) AS events FROM o GROUP BY userid),
s AS (SELECT userid, count(DISTINCT sessionid) AS service_sessions FROM ev GROUP BY userid)
SELECT userid, coalesce(gap_sessions, 0) AS gap_sessions, coalesce(service_sessions, 0) AS service_sessions,
  coalesce(events, 0) AS events
FROM g FULL JOIN s USING (userid)

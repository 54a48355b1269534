WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
u AS (SELECT userid, count(*) AS user_events, max(ts) AS last_event FROM ev GROUP BY userid)
SELECT ev.userid, ts, sessionid, iteminsession, page, user_events, last_event
FROM ev LEFT JOIN u USING (userid)

WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
ranked AS (SELECT userid, level, row_number() OVER (PARTITION BY userid
    ORDER BY ts DESC NULLS LAST, iteminsession DESC NULLS LAST, level DESC NULLS LAST) AS r FROM ev),
u AS (SELECT userid, max(ts) AS last_event, max(ts) - max(registration) AS d,
    CAST(max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS INTEGER) AS churn_user
  FROM ev GROUP BY userid)
SELECT ev.ts, ev.userid, sessionid, page, iteminsession, auth, method, status, ev.level, useragent,
  lastname, firstname, registration, gender, artist, song, length,
  make_timestamp((ev.ts // 1000) * 1000000) AS event_ts, CAST(epoch_ms(ev.ts) AS DATE) AS date,
  u.last_event, ranked.level AS last_level,
  CAST(sign(u.d) * (abs(u.d) // 86400000) AS INTEGER) AS registered_days, u.churn_user
FROM ev JOIN u ON ev.userid = u.userid JOIN ranked ON ranked.userid = ev.userid AND ranked.r = 1

WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
u AS (SELECT userid,
        min(CASE WHEN page = 'Cancellation Confirmation' THEN ts END) AS first_cancel,
        bool_or(page = 'Cancellation Confirmation' AND ts IS NULL) AS null_cancel
      FROM ev GROUP BY userid)
SELECT ev.userid, ts, sessionid, iteminsession, page,
  CAST(CASE WHEN ts IS NULL THEN coalesce(null_cancel, false)
       ELSE coalesce(ts >= first_cancel, false) END AS INTEGER) AS churned
FROM ev JOIN u USING (userid)

WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
u AS (SELECT userid, max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn_user
      FROM ev GROUP BY userid)
SELECT ev.userid, ts, sessionid, iteminsession, page, CAST(churn_user AS INTEGER) AS churn_user
FROM ev JOIN u USING (userid)

WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
u AS (SELECT userid, max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS churn_user,
        max(ts) - max(registration) AS d FROM ev GROUP BY userid)
SELECT userid, CAST(churn_user AS INTEGER) AS churn_user,
  CAST(sign(d) * (abs(d) // 86400000) AS DOUBLE) AS registered_days
FROM u

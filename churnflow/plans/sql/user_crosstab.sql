WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL), uc AS (SELECT userid, CAST(max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS INTEGER) AS churn_user FROM ev GROUP BY userid),
c AS (SELECT level, churn_user, count(DISTINCT ev.userid) AS users
      FROM ev JOIN uc USING (userid) GROUP BY level, churn_user)
SELECT level,
  max(CASE WHEN churn_user = 0 THEN users END) AS churn_0,
  max(CASE WHEN churn_user = 1 THEN users END) AS churn_1
FROM c GROUP BY level

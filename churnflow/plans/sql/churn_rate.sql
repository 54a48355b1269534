WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL), uc AS (SELECT userid, CAST(max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS INTEGER) AS churn_user FROM ev GROUP BY userid)
SELECT count(*) AS users, CAST(coalesce(sum(churn_user), 0) AS BIGINT) AS churned,
  CASE WHEN count(*) > 0 THEN sum(churn_user) / count(*) END AS churn_rate
FROM uc

WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL), uc AS (SELECT userid, CAST(max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS INTEGER) AS churn_user FROM ev GROUP BY userid)
SELECT CASE WHEN strpos(location, ',') > 0 THEN trim(split_part(location, ',', 2), ' ') END AS region,
  churn_user, count(DISTINCT ev.userid) AS users
FROM ev JOIN uc USING (userid) GROUP BY 1, 2

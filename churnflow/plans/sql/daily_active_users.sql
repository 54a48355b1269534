WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL)
SELECT CAST(epoch_ms(ts) AS DATE) AS date,
  count(DISTINCT userid) AS active_users,
  count(DISTINCT CASE WHEN level = 'paid' THEN userid END) AS paid_users,
  count(DISTINCT (userid, sessionid)) AS sessions,
  count(*) AS events,
  count(*) FILTER (WHERE page = 'Cancellation Confirmation') AS cancellations
FROM ev WHERE ts IS NOT NULL GROUP BY 1

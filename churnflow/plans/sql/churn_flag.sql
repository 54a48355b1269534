SELECT userid, ts, page, CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END AS churn
FROM listen_log

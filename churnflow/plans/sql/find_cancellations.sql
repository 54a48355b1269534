WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL)
SELECT * FROM ev WHERE page = 'Cancellation Confirmation'

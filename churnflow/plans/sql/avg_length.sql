WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL)
SELECT userid, coalesce(avg(length), 0.0) AS avg_length FROM ev GROUP BY userid

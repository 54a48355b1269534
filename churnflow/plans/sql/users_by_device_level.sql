WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL)
SELECT nullif(regexp_extract(useragent, '^[^(]*\([\s;]*([^\s;(]+)', 1), '') AS device, level,
  count(DISTINCT userid) AS users
FROM ev GROUP BY 1, 2

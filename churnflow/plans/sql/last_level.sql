WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
ranked AS (
  SELECT userid, level, row_number() OVER (
    PARTITION BY userid
    ORDER BY ts DESC NULLS LAST, iteminsession DESC NULLS LAST, level DESC NULLS LAST) AS r
  FROM ev)
SELECT userid, level AS last_level FROM ranked WHERE r = 1

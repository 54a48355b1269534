WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
o AS (SELECT userid, level, lag(level) OVER (PARTITION BY userid
    ORDER BY ts NULLS FIRST, iteminsession NULLS FIRST, level NULLS FIRST) AS prev
  FROM ev WHERE level IS NOT NULL)
SELECT userid,
  count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
  count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades
FROM o GROUP BY userid

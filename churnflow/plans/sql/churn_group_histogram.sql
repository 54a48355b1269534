WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL),
u AS (SELECT userid, CAST(max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS INTEGER) AS churn_user,
    CAST(sign(max(ts) - max(registration)) * (abs(max(ts) - max(registration)) // 86400000) AS DOUBLE) AS registered_days,
    CAST(count(DISTINCT sessionid) AS DOUBLE) AS sessionid_count, avg(iteminsession) AS avg_iteminsession
  FROM ev GROUP BY userid),
long AS (
  SELECT 'registered_days' AS metric, churn_user, registered_days AS v FROM u WHERE registered_days IS NOT NULL
  UNION ALL SELECT 'sessionid_count', churn_user, sessionid_count FROM u WHERE sessionid_count IS NOT NULL
  UNION ALL SELECT 'avg_iteminsession', churn_user, avg_iteminsession FROM u WHERE avg_iteminsession IS NOT NULL),
r AS (SELECT metric, churn_user, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 10.0 AS w FROM long GROUP BY 1, 2),
b AS (SELECT l.metric, l.churn_user,
    CASE WHEN r.w = 0 THEN 1 ELSE least(CAST(floor((l.v - r.lo) / r.w) AS BIGINT) + 1, 10) END AS bin
  FROM long l JOIN r ON l.metric = r.metric AND l.churn_user = r.churn_user),
c AS (SELECT metric, churn_user, bin, count(*) AS n FROM b GROUP BY 1, 2, 3),
g AS (SELECT metric, churn_user, lo, w, unnest(CASE WHEN w = 0 THEN [1] ELSE range(1, 11) END) AS bin FROM r)
SELECT g.metric, g.churn_user, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower,
  CASE WHEN w = 0 THEN lo ELSE lo + g.bin * w END AS upper, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON c.metric = g.metric AND c.churn_user = g.churn_user AND c.bin = g.bin

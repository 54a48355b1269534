WITH ev AS (SELECT * EXCLUDE (part_date) FROM listen_log WHERE userid IS NOT NULL AND userid <> '' AND sessionid IS NOT NULL), uc AS (SELECT userid, CAST(max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS INTEGER) AS churn_user FROM ev GROUP BY userid),
pages AS (SELECT page FROM page_kinds WHERE kind = 'feature'),
cnts AS (SELECT userid, page, count(*) AS n FROM ev GROUP BY 1, 2),
grid AS (SELECT userid, churn_user, unnest((SELECT list(page) FROM pages)) AS page FROM uc),
long AS (SELECT grid.userid, grid.churn_user, grid.page, CAST(coalesce(cnts.n, 0) AS DOUBLE) AS cnt
  FROM grid LEFT JOIN cnts ON cnts.userid = grid.userid AND cnts.page = grid.page),
q AS (SELECT page, churn_user, count(*) AS n, quantile_cont(cnt, 0.25) AS q1, quantile_cont(cnt, 0.5) AS median,
    quantile_cont(cnt, 0.75) AS q3 FROM long GROUP BY 1, 2),
w AS (SELECT l.page, l.churn_user,
    min(l.cnt) FILTER (WHERE l.cnt >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
    max(l.cnt) FILTER (WHERE l.cnt <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM long l JOIN q ON l.page = q.page AND l.churn_user = q.churn_user GROUP BY 1, 2),
o AS (SELECT l.page, l.churn_user, count(*) FILTER (WHERE l.cnt < w.whisker_low OR l.cnt > w.whisker_high) AS outliers
  FROM long l JOIN w ON l.page = w.page AND l.churn_user = w.churn_user GROUP BY 1, 2)
SELECT q.page, q.churn_user, n, q1, median, q3, q3 - q1 AS iqr, whisker_low, whisker_high, outliers
FROM q JOIN w USING (page, churn_user) JOIN o USING (page, churn_user)

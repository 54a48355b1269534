WITH p AS (SELECT DISTINCT * FROM churn_predictions WHERE label IS NOT NULL),
c AS (SELECT model, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct,
    count(*) FILTER (WHERE label = 0) AS l0, count(*) FILTER (WHERE prediction = 0) AS p0,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS t0,
    count(*) FILTER (WHERE label = 1) AS l1, count(*) FILTER (WHERE prediction = 1) AS p1,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS t1
  FROM p GROUP BY model),
m AS (SELECT *,
    CASE WHEN p0 > 0 THEN t0 / p0 ELSE 0.0 END AS pr0, CASE WHEN l0 > 0 THEN t0 / l0 ELSE 0.0 END AS rc0,
    CASE WHEN p1 > 0 THEN t1 / p1 ELSE 0.0 END AS pr1, CASE WHEN l1 > 0 THEN t1 / l1 ELSE 0.0 END AS rc1
  FROM c),
f AS (SELECT *,
    CASE WHEN pr0 + rc0 > 0 THEN 2 * pr0 * rc0 / (pr0 + rc0) ELSE 0.0 END AS f0,
    CASE WHEN pr1 + rc1 > 0 THEN 2 * pr1 * rc1 / (pr1 + rc1) ELSE 0.0 END AS f1
  FROM m)
SELECT model, n, correct / n AS accuracy,
  (l0 * pr0 + l1 * pr1) / n AS weighted_precision,
  (l0 * rc0 + l1 * rc1) / n AS weighted_recall,
  (l0 * f0 + l1 * f1) / n AS weighted_f1,
  f1 AS churn_f1
FROM f

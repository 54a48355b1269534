WITH p AS (SELECT DISTINCT * FROM churn_predictions WHERE label IS NOT NULL),
c AS (SELECT model, probability AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
    count(*) FILTER (WHERE label = 0) AS neg FROM p GROUP BY 1, 2),
cum AS (SELECT model, threshold, pos, neg,
    CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp,
    sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
  FROM c WINDOW w AS (PARTITION BY model ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
a AS (SELECT model, CASE WHEN max(P) > 0 AND max(N) > 0
    THEN sum(pos * (N - fp + 0.5 * neg)) / (max(P) * max(N)) END AS auc FROM cum GROUP BY model),
c2 AS (SELECT model, prediction AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
    count(*) FILTER (WHERE label = 0) AS neg FROM p GROUP BY 1, 2),
cum2 AS (SELECT model, pos, neg, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
  FROM c2 WINDOW w AS (PARTITION BY model ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
b AS (SELECT model, CASE WHEN max(P) > 0 AND max(N) > 0
    THEN sum(pos * (N - fp + 0.5 * neg)) / (max(P) * max(N)) END AS auc_prediction FROM cum2 GROUP BY model)
SELECT model, auc, auc_prediction FROM a JOIN b USING (model)

WITH p AS (SELECT DISTINCT * FROM churn_predictions WHERE label IS NOT NULL),
c AS (SELECT model, probability AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
    count(*) FILTER (WHERE label = 0) AS neg FROM p GROUP BY 1, 2),
cum AS (SELECT model, threshold, pos, neg,
    CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp,
    sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
  FROM c WINDOW w AS (PARTITION BY model ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model, threshold, tp, fp, CASE WHEN P > 0 THEN tp / P END AS recall, tp / (tp + fp) AS precision
FROM cum

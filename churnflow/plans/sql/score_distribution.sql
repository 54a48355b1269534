WITH p AS (SELECT DISTINCT * FROM churn_predictions)
SELECT model, DATE '1970-01-01' + CAST(floor(epoch(scored_at) / 86400) AS INTEGER) AS score_date,
  count(*) AS users, avg(probability) AS mean_probability, avg(prediction) AS predicted_churn_rate,
  count(label) AS labelled, avg(label) AS observed_churn_rate
FROM p GROUP BY 1, 2

-- AUC of each model with the variance of its placements, and their difference for each pair of models
WITH scored AS (
  SELECT model, prob, y_true,
         count(*) FILTER (y_true = 1) OVER (PARTITION BY model) AS p,
         count(*) FILTER (y_true = 0) OVER (PARTITION BY model) AS n,
         count(*) FILTER (y_true = 0) OVER below AS neg_upto,
         count(*) FILTER (y_true = 1) OVER below AS pos_upto,
         count(*) FILTER (y_true = 0) OVER (PARTITION BY model, prob) AS neg_same,
         count(*) FILTER (y_true = 1) OVER (PARTITION BY model, prob) AS pos_same
  FROM scored_rows WHERE prob IS NOT NULL
  WINDOW below AS (PARTITION BY model ORDER BY prob RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), placed AS (
  SELECT model, p, n, y_true,
         CASE WHEN y_true = 1 THEN (neg_upto - 0.5 * neg_same) / nullif(n, 0)
              ELSE (p - pos_upto + 0.5 * pos_same) / nullif(p, 0) END AS share
  FROM scored
), found AS (
  SELECT model, avg(share) FILTER (y_true = 1) AS auc,
         CASE WHEN any_value(p) > 1 AND any_value(n) > 1
              THEN var_samp(share) FILTER (y_true = 1) / any_value(p) + var_samp(share) FILTER (y_true = 0) / any_value(n) END AS variance
  FROM placed GROUP BY model
), pairs AS (
  SELECT a.model AS model_a, b.model AS model_b, a.auc AS auc_a, b.auc AS auc_b,
         a.auc - b.auc AS difference, sqrt(a.variance + b.variance) AS std_error
  FROM found a JOIN found b ON a.model < b.model
)
SELECT *, difference - 1.96 * std_error AS low, difference + 1.96 * std_error AS high FROM pairs

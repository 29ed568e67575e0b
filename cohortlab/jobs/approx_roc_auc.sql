-- approx_roc_auc: the expected result of the job of the same name, over the tables as views.
WITH s AS (SELECT model, y_true, prob FROM scored_rows WHERE prob IS NOT NULL),
c AS (SELECT model, count(*) FILTER (WHERE y_true = 1) AS positives, count(*) FILTER (WHERE y_true = 0) AS negatives FROM s GROUP BY model),
p AS (SELECT a.model, sum(CASE WHEN a.prob > b.prob THEN 1.0 WHEN a.prob = b.prob THEN 0.5 ELSE 0.0 END) AS area
      FROM s a JOIN s b ON a.model = b.model AND a.y_true = 1 AND b.y_true = 0 GROUP BY a.model)
SELECT c.model, c.positives, c.negatives, CASE WHEN c.positives > 0 AND c.negatives > 0 THEN p.area / (c.positives * c.negatives) END AS auc
FROM c LEFT JOIN p ON c.model = p.model

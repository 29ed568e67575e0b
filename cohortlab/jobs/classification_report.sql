-- classification_report: the expected result of the job of the same name, over the tables as views.
WITH r AS (SELECT * FROM scored_rows WHERE true_class IS NOT NULL),
cls AS (SELECT DISTINCT model, true_class AS cls FROM r UNION SELECT DISTINCT model, pred_class FROM r WHERE pred_class IS NOT NULL),
pc AS (SELECT c.model, c.cls, count(*) FILTER (WHERE r.true_class = c.cls AND r.pred_class = c.cls) AS tp,
  count(*) FILTER (WHERE r.true_class = c.cls) AS support, count(*) FILTER (WHERE r.pred_class = c.cls) AS predicted
  FROM cls c JOIN r ON r.model = c.model GROUP BY c.model, c.cls),
sc AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision, CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM pc),
sf AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM sc)
SELECT model, cls AS entry, precision, recall, f1, CAST(support AS BIGINT) AS support FROM sf
UNION ALL SELECT model, 'accuracy', NULL, NULL, sum(tp) / sum(support), CAST(sum(support) AS BIGINT) FROM sf GROUP BY model
UNION ALL SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM sf GROUP BY model
UNION ALL SELECT model, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support), sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM sf GROUP BY model

-- confusion_matrix: the expected result of the job of the same name, over the tables as views.
WITH r AS (SELECT * FROM scored_rows WHERE true_class IS NOT NULL),
cls AS (SELECT DISTINCT model, true_class AS cls FROM r UNION SELECT DISTINCT model, pred_class FROM r WHERE pred_class IS NOT NULL),
cnt AS (SELECT model, true_class, pred_class, count(*) AS n FROM r GROUP BY ALL)
SELECT a.model, a.cls AS true_class, b.cls AS pred_class, CAST(coalesce(cnt.n, 0) AS BIGINT) AS count
FROM cls a JOIN cls b ON a.model = b.model LEFT JOIN cnt ON cnt.model = a.model AND cnt.true_class = a.cls AND cnt.pred_class = b.cls

-- binary_f1: the expected result of the job of the same name, over the tables as views.
SELECT model, tp, fp, fn, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM (
SELECT model, count(*) FILTER (WHERE logit >= 0 AND y_true = 1) AS tp, count(*) FILTER (WHERE logit >= 0 AND y_true = 0) AS fp,
count(*) FILTER (WHERE logit < 0 AND y_true = 1) AS fn FROM scored_rows GROUP BY model)

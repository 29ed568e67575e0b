-- accuracy: the expected result of the job of the same name, over the tables as views.
SELECT model, count(*) AS rows, avg(CASE WHEN (CASE WHEN logit >= 0 THEN 1 ELSE 0 END) = y_true THEN 1.0 ELSE 0.0 END) AS binary_acc,
count(*) FILTER (WHERE true_class IS NOT NULL AND pred_class = true_class) / count(true_class) AS class_acc FROM scored_rows GROUP BY model

-- evaluate_logits: the expected result of the job of the same name, over the tables as views.
SELECT model, count(*) AS rows, avg(greatest(logit, 0) - logit * y_true + ln(1 + exp(-abs(logit)))) AS loss,
avg(CASE WHEN (CASE WHEN logit >= 0 THEN 1 ELSE 0 END) = y_true THEN 1.0 ELSE 0.0 END) AS accuracy FROM scored_rows GROUP BY model

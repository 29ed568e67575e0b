-- log_loss: the expected result of the job of the same name, over the tables as views.
SELECT model, count(*) AS rows, avg(-(y_true * greatest(CASE WHEN prob > 0 THEN ln(prob) ELSE -100 END, -100) + (1 - y_true) * greatest(CASE WHEN prob < 1 THEN ln(1 - prob) ELSE -100 END, -100))) AS loss
FROM scored_rows WHERE prob IS NOT NULL GROUP BY model

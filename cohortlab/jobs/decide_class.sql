-- decide_class: the expected result of the job of the same name, over the tables as views.
SELECT score_id, CASE WHEN prob IS NULL THEN NULL WHEN prob > 0.5 THEN 1 ELSE 0 END AS by_prob,
CASE WHEN logit >= 0.5 THEN 1 ELSE 0 END AS by_logit, CASE WHEN logit >= 0 THEN 1 ELSE 0 END AS by_logit0,
CAST(list_position(class_logits, list_max(class_logits)) - 1 AS INTEGER) AS by_argmax FROM scored_rows

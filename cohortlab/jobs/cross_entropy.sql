-- cross_entropy: the expected result of the job of the same name, over the tables as views.
SELECT model, count(*) AS rows, avg(lse - class_logits[ti + 1]) AS loss, avg(CASE WHEN am = ti THEN 1.0 ELSE 0.0 END) AS accuracy FROM (
SELECT model, class_logits, list_max(class_logits) + ln(list_sum(list_transform(class_logits, lambda x: exp(x - list_max(class_logits))))) AS lse,
list_position(['At Risk', 'Disease', 'Healthy'], true_class) - 1 AS ti, list_position(class_logits, list_max(class_logits)) - 1 AS am
FROM scored_rows WHERE true_class IN ('At Risk', 'Disease', 'Healthy')) GROUP BY model

-- decode_labels: the expected result of the job of the same name, over the tables as views.
SELECT score_id, code, ['At Risk', 'Disease', 'Healthy'][code + 1] AS label FROM (
SELECT score_id, CAST(list_position(class_logits, list_max(class_logits)) - 1 AS INTEGER) AS code FROM scored_rows)

-- encode_labels_first_seen: the expected result of the job of the same name, over the tables as views.
SELECT Class AS label, CAST(row_number() OVER (ORDER BY first_sample_id, Class) - 1 AS INTEGER) AS code, first_sample_id
FROM (SELECT Class, min(sample_id) AS first_sample_id FROM blood_panel WHERE split = 'train' AND Class IS NOT NULL GROUP BY Class)

-- encode_labels_sorted: the expected result of the job of the same name, over the tables as views.
WITH l AS (SELECT Class, CAST(row_number() OVER (ORDER BY Class) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT Class FROM blood_panel WHERE split = 'train' AND Class IS NOT NULL))
SELECT b.sample_id, b.split, l.code FROM blood_panel b JOIN l ON b.Class = l.Class

-- distinct_classes: the expected result of the job of the same name, over the tables as views.
SELECT Class AS label, count(*) AS rows, CAST(count(*) OVER () AS INTEGER) AS n_classes FROM blood_panel WHERE split = 'train' AND Class IS NOT NULL GROUP BY Class

-- load_split: the expected result of the job of the same name, over the tables as views.
SELECT 'clinical' AS source, count(*) AS rows FROM clinical_intake WHERE split = 'train'
UNION ALL SELECT 'ct', count(*) FROM ct_features WHERE split = 'train'
UNION ALL SELECT 'pet', count(*) FROM pet_features WHERE split = 'train'

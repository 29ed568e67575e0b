WITH tokens AS (SELECT unnest(['?','NA','N/A','na','-','None','null','Nan','nan','NaN','none','Null','NULL','n/a','#N/A','#N/A N/A','#NA','<NA>','-NaN','-nan','1.#IND','1.#QNAN','-1.#IND','-1.#QNAN','']) AS t),
given AS (
  SELECT 'clinical' AS source, PatientID AS p, CenterID AS c, least(greatest(Outcome, 0), 1) AS o, intake_id AS i FROM clinical_intake
  UNION ALL SELECT 'ct', PatientID, CenterID, least(greatest(Outcome, 0), 1), scan_id FROM ct_features
  UNION ALL SELECT 'pet', PatientID, CenterID, least(greatest(Outcome, 0), 1), scan_id FROM pet_features),
cleaned AS (
  SELECT *, trim(p, E' \t\n\r\x0b\x0c') AS tp, trim(c, E' \t\n\r\x0b\x0c') AS tc,
    CASE WHEN c NOT IN (SELECT t FROM tokens) THEN c END AS c_all,
    CASE WHEN c NOT IN (SELECT t FROM tokens WHERE t NOT IN ('Nan', 'none', 'Null')) THEN c END AS c_key FROM given),
entering AS (
  SELECT 'keep_all' AS rule_set, source, p, c_all AS c, o FROM cleaned
  UNION ALL SELECT DISTINCT 'per_key', source, p, c_key, o FROM cleaned
  UNION ALL SELECT 'per_patient', source, tp, CASE WHEN tc NOT IN (SELECT t FROM tokens) THEN upper(tc[1]) || lower(tc[2:]) END, o FROM
    (SELECT *, row_number() OVER (PARTITION BY source, tp ORDER BY i) AS r FROM cleaned) WHERE r = 1),
joined AS (
  SELECT a.rule_set, trim(a.p, E' \t\n\r\x0b\x0c') AS p, a.o FROM entering a
  JOIN entering b ON a.rule_set = b.rule_set AND a.p = b.p AND a.c IS NOT DISTINCT FROM b.c AND a.o = b.o AND b.source = 'ct'
  JOIN entering d ON a.rule_set = d.rule_set AND a.p = d.p AND a.c IS NOT DISTINCT FROM d.c AND a.o = d.o AND d.source = 'pet'
  WHERE a.source = 'clinical')
SELECT rule_set, clinical_rows, ct_rows, pet_rows, coalesce(joined_rows, 0) AS joined_rows, coalesce(patients, 0) AS patients, positive_share
FROM (SELECT rule_set, count(*) FILTER (source = 'clinical') AS clinical_rows, count(*) FILTER (source = 'ct') AS ct_rows, count(*) FILTER (source = 'pet') AS pet_rows FROM entering GROUP BY 1)
LEFT JOIN (SELECT rule_set, count(*) AS joined_rows, count(DISTINCT p) AS patients, avg(o) AS positive_share FROM joined GROUP BY 1) USING (rule_set)

-- Treatments and patients listing each medication.
WITH t AS (SELECT DISTINCT * FROM treatment_records),
a AS (SELECT treatment_id, patient_id, json_extract(document, '$.medications') AS meds FROM t
      WHERE CASE WHEN json_valid(document) THEN json_type(document, '$.medications') = 'ARRAY' ELSE false END),
e AS (SELECT treatment_id, patient_id, unnest(CAST(meds AS JSON[])) AS item FROM a),
s AS (SELECT DISTINCT treatment_id, patient_id, json_extract_string(item, '$') AS medication FROM e WHERE json_type(item) = 'VARCHAR')
SELECT medication, count(DISTINCT treatment_id) AS treatments, count(DISTINCT patient_id) AS patients FROM s GROUP BY 1

-- Medication treatments listing three or more medications, first 10 by id.
WITH t AS (SELECT DISTINCT * FROM treatment_records WHERE lower(rtrim(treatment_type)) = 'medication'),
m AS (SELECT t.*, CASE WHEN json_valid(document) THEN json_extract(document, '$.medications') END AS meds FROM t),
c AS (SELECT m.*, CASE WHEN meds IS NULL THEN NULL
                       WHEN json_type(meds) = 'ARRAY' THEN json_array_length(meds)
                       WHEN json_type(meds) = 'OBJECT' THEN len(json_keys(meds))
                       ELSE 1 END AS medication_count FROM m),
p AS (SELECT patient_id, min(first_name) fn, min(last_name) ln FROM patients GROUP BY patient_id)
SELECT c.treatment_id, c.patient_id, p.fn || ' ' || p.ln AS patient_name, CAST(c.medication_count AS INTEGER) AS medication_count,
       CAST(c.meds AS VARCHAR) AS medications
FROM c JOIN p USING (patient_id) WHERE c.medication_count >= 3
ORDER BY c.treatment_id LIMIT 10

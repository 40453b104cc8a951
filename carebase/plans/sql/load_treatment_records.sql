-- Valid treatment documents, one per treatment_id, with the derived status.
WITH r AS (SELECT DISTINCT * FROM treatment_records),
v AS (SELECT r.*, CASE WHEN json_valid(document) THEN document END AS jd FROM r),
a AS (SELECT v.*, CASE
        WHEN jd IS NULL THEN 'malformed'
        WHEN json_type(jd) <> 'OBJECT' THEN 'not_object'
        WHEN length(treatment_id) > 20 OR length(treatment_type) > 30 THEN 'length'
        WHEN treatment_id IN (SELECT treatment_id FROM r GROUP BY 1 HAVING count(*) > 1) THEN 'duplicate_key' END AS rule FROM v)
SELECT treatment_id, patient_id, doctor_id, appointment_id, treatment_type, document,
       CASE WHEN length(json_extract_string(jd, '$.status')) <= 40 THEN json_extract_string(jd, '$.status') END AS treatment_status
FROM a WHERE rule IS NULL

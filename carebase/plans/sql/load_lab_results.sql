-- The newest valid lab result per lab_id with the derived status.
WITH r AS (SELECT DISTINCT * FROM lab_results),
v AS (SELECT r.*, CASE WHEN json_valid(document) THEN document END AS jd FROM r),
a AS (SELECT v.*, CASE
        WHEN jd IS NULL THEN 'malformed'
        WHEN json_type(jd) <> 'OBJECT' THEN 'not_object'
        WHEN NOT json_exists(jd, '$.status') THEN 'no_status'
        WHEN length(lab_id) > 20 OR length(test_type) > 50 THEN 'length' END AS rule FROM v),
k AS (SELECT * FROM a WHERE rule IS NULL QUALIFY row_number() OVER (PARTITION BY lab_id ORDER BY test_date DESC, document DESC) = 1)
SELECT lab_id, patient_id, doctor_id, appointment_id, test_type, test_date, document,
       CASE WHEN length(json_extract_string(jd, '$.status')) <= 40 THEN json_extract_string(jd, '$.status') END AS lab_status
FROM k

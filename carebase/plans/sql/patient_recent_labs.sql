-- The three newest current lab results of every patient.
WITH l AS (SELECT * FROM lab_results QUALIFY row_number() OVER (PARTITION BY lab_id ORDER BY test_date DESC, document DESC) = 1),
r AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY test_date DESC, lab_id DESC) <= 3)
SELECT patient_id, lab_id, test_type, test_date,
       CASE WHEN json_valid(document) THEN json_extract_string(document, '$.status') END AS lab_status,
       CASE WHEN json_valid(document) THEN json_extract_string(document, '$.findings') END AS findings
FROM r

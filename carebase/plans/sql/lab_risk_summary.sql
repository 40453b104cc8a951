-- Every current lab result with its patient, status and findings.
WITH l AS (SELECT * FROM lab_results QUALIFY row_number() OVER (PARTITION BY lab_id ORDER BY test_date DESC, document DESC) = 1),
p AS (SELECT patient_id, min(first_name) fn, min(last_name) ln FROM patients GROUP BY patient_id)
SELECT l.lab_id, l.patient_id, p.fn || ' ' || p.ln AS patient_name, l.test_type, l.test_date,
       CASE WHEN json_valid(document) THEN json_extract_string(document, '$.status') END AS lab_status,
       CASE WHEN json_valid(document) THEN json_extract_string(document, '$.findings') END AS findings
FROM l JOIN p USING (patient_id)

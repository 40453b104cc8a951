-- The 15 newest labs with status Abnormal - Reviewed or Pending Review.
WITH l AS (SELECT * FROM lab_results QUALIFY row_number() OVER (PARTITION BY lab_id ORDER BY test_date DESC, document DESC) = 1),
s AS (SELECT l.*, CASE WHEN json_valid(document) THEN json_extract_string(document, '$.status') END AS lab_status,
             CASE WHEN json_valid(document) THEN json_extract_string(document, '$.findings') END AS findings FROM l),
p AS (SELECT patient_id, min(first_name) fn, min(last_name) ln FROM patients GROUP BY patient_id)
SELECT s.lab_id, s.patient_id, p.fn || ' ' || p.ln AS patient_name, s.test_type, s.test_date, s.lab_status, s.findings
FROM s JOIN p USING (patient_id)
WHERE s.lab_status IN ('Abnormal - Reviewed', 'Pending Review')
ORDER BY s.test_date DESC, s.lab_id ASC LIMIT 15

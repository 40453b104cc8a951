-- Current lab documents whose status is Abnormal - Reviewed.
WITH l AS (SELECT * FROM lab_results QUALIFY row_number() OVER (PARTITION BY lab_id ORDER BY test_date DESC, document DESC) = 1)
SELECT lab_id AS doc_id, patient_id, test_date AS doc_date, document FROM l
WHERE CASE WHEN json_valid(document) THEN json_extract_string(document, '$.status') = 'Abnormal - Reviewed' ELSE false END

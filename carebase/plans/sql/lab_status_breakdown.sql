-- Current lab results per test type and document status.
WITH l AS (SELECT * FROM lab_results QUALIFY row_number() OVER (PARTITION BY lab_id ORDER BY test_date DESC, document DESC) = 1)
SELECT test_type, CASE WHEN json_valid(document) THEN json_extract_string(document, '$.status') END AS lab_status,
       count(*) AS total_results
FROM l GROUP BY 1, 2 ORDER BY test_type, total_results DESC, lab_status

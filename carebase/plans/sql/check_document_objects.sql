-- Documents that are invalid JSON or not a JSON object.
SELECT DISTINCT 'clinical_notes' AS table_name, CAST(note_id AS VARCHAR) AS row_key,
  CASE WHEN NOT json_valid(document) THEN 'malformed' ELSE 'not_object' END AS rule, document
FROM clinical_notes WHERE document IS NOT NULL AND (NOT json_valid(document) OR CASE WHEN json_valid(document) THEN json_type(document) <> 'OBJECT' END)
UNION ALL
SELECT DISTINCT 'treatment_records' AS table_name, CAST(treatment_id AS VARCHAR) AS row_key,
  CASE WHEN NOT json_valid(document) THEN 'malformed' ELSE 'not_object' END AS rule, document
FROM treatment_records WHERE document IS NOT NULL AND (NOT json_valid(document) OR CASE WHEN json_valid(document) THEN json_type(document) <> 'OBJECT' END)
UNION ALL
SELECT DISTINCT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key,
  CASE WHEN NOT json_valid(document) THEN 'malformed' ELSE 'not_object' END AS rule, document
FROM lab_results WHERE document IS NOT NULL AND (NOT json_valid(document) OR CASE WHEN json_valid(document) THEN json_type(document) <> 'OBJECT' END)

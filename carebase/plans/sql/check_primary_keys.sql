-- Keys that are NULL or shared by different rows.
SELECT 'departments' AS table_name, CAST(department_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, count(*) AS rows
FROM (SELECT DISTINCT * FROM departments) WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) >= 2
UNION ALL
SELECT 'departments', NULL, 'null_key', count(*) FROM (SELECT DISTINCT * FROM departments) WHERE department_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, count(*) AS rows
FROM (SELECT DISTINCT * FROM doctors) WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) >= 2
UNION ALL
SELECT 'doctors', NULL, 'null_key', count(*) FROM (SELECT DISTINCT * FROM doctors) WHERE doctor_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, count(*) AS rows
FROM (SELECT DISTINCT * FROM patients) WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) >= 2
UNION ALL
SELECT 'patients', NULL, 'null_key', count(*) FROM (SELECT DISTINCT * FROM patients) WHERE patient_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'appointments' AS table_name, CAST(appointment_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, count(*) AS rows
FROM (SELECT DISTINCT * FROM appointments) WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) >= 2
UNION ALL
SELECT 'appointments', NULL, 'null_key', count(*) FROM (SELECT DISTINCT * FROM appointments) WHERE appointment_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'billing' AS table_name, CAST(bill_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, count(*) AS rows
FROM (SELECT DISTINCT * FROM billing) WHERE bill_id IS NOT NULL GROUP BY bill_id HAVING count(*) >= 2
UNION ALL
SELECT 'billing', NULL, 'null_key', count(*) FROM (SELECT DISTINCT * FROM billing) WHERE bill_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'clinical_notes' AS table_name, CAST(note_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, count(*) AS rows
FROM (SELECT DISTINCT * FROM clinical_notes) WHERE note_id IS NOT NULL GROUP BY note_id HAVING count(*) >= 2
UNION ALL
SELECT 'clinical_notes', NULL, 'null_key', count(*) FROM (SELECT DISTINCT * FROM clinical_notes) WHERE note_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'treatment_records' AS table_name, CAST(treatment_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, count(*) AS rows
FROM (SELECT DISTINCT * FROM treatment_records) WHERE treatment_id IS NOT NULL GROUP BY treatment_id HAVING count(*) >= 2
UNION ALL
SELECT 'treatment_records', NULL, 'null_key', count(*) FROM (SELECT DISTINCT * FROM treatment_records) WHERE treatment_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key, 'duplicate_key' AS rule, count(*) AS rows
FROM (SELECT DISTINCT * FROM lab_results) WHERE lab_id IS NOT NULL GROUP BY lab_id HAVING count(*) >= 2
UNION ALL
SELECT 'lab_results', NULL, 'null_key', count(*) FROM (SELECT DISTINCT * FROM lab_results) WHERE lab_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'document_collection_catalog' AS table_name, CAST(collection_name AS VARCHAR) AS row_key, 'duplicate_key' AS rule, count(*) AS rows
FROM (SELECT DISTINCT * FROM document_collection_catalog) WHERE collection_name IS NOT NULL GROUP BY collection_name HAVING count(*) >= 2
UNION ALL
SELECT 'document_collection_catalog', NULL, 'null_key', count(*) FROM (SELECT DISTINCT * FROM document_collection_catalog) WHERE collection_name IS NULL HAVING count(*) > 0

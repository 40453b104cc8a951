-- Enumerated values outside their domain, ignoring case and surrounding spaces.
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'gender' AS column_name, gender AS value
FROM patients WHERE gender IS NOT NULL AND lower(trim(gender)) NOT IN ('male', 'female')
UNION ALL
SELECT DISTINCT 'appointments' AS table_name, CAST(appointment_id AS VARCHAR) AS row_key, 'status' AS column_name, status AS value
FROM appointments WHERE status IS NOT NULL AND lower(trim(status)) NOT IN ('completed', 'scheduled', 'cancelled', 'no-show')
UNION ALL
SELECT DISTINCT 'billing' AS table_name, CAST(bill_id AS VARCHAR) AS row_key, 'payment_method' AS column_name, payment_method AS value
FROM billing WHERE payment_method IS NOT NULL AND lower(trim(payment_method)) NOT IN ('insurance', 'credit card', 'cash', 'bank transfer')
UNION ALL
SELECT DISTINCT 'billing' AS table_name, CAST(bill_id AS VARCHAR) AS row_key, 'payment_status' AS column_name, payment_status AS value
FROM billing WHERE payment_status IS NOT NULL AND lower(trim(payment_status)) NOT IN ('paid', 'pending', 'overdue', 'partially paid')
UNION ALL
SELECT DISTINCT 'document_collection_catalog' AS table_name, CAST(collection_name AS VARCHAR) AS row_key, 'modelling_choice' AS column_name, modelling_choice AS value
FROM document_collection_catalog WHERE modelling_choice IS NOT NULL AND lower(trim(modelling_choice)) NOT IN ('embedded json document', 'referenced relational link')

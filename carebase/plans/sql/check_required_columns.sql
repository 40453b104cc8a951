-- NULLs in required columns.
SELECT DISTINCT 'departments' AS table_name, CAST(department_id AS VARCHAR) AS row_key, 'department_id' AS column_name FROM departments WHERE department_id IS NULL
UNION ALL
SELECT DISTINCT 'departments' AS table_name, CAST(department_id AS VARCHAR) AS row_key, 'department_name' AS column_name FROM departments WHERE department_name IS NULL
UNION ALL
SELECT DISTINCT 'departments' AS table_name, CAST(department_id AS VARCHAR) AS row_key, 'location' AS column_name FROM departments WHERE location IS NULL
UNION ALL
SELECT DISTINCT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'doctor_id' AS column_name FROM doctors WHERE doctor_id IS NULL
UNION ALL
SELECT DISTINCT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'first_name' AS column_name FROM doctors WHERE first_name IS NULL
UNION ALL
SELECT DISTINCT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'last_name' AS column_name FROM doctors WHERE last_name IS NULL
UNION ALL
SELECT DISTINCT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'specialization' AS column_name FROM doctors WHERE specialization IS NULL
UNION ALL
SELECT DISTINCT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'department_id' AS column_name FROM doctors WHERE department_id IS NULL
UNION ALL
SELECT DISTINCT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'years_experience' AS column_name FROM doctors WHERE years_experience IS NULL
UNION ALL
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'patient_id' AS column_name FROM patients WHERE patient_id IS NULL
UNION ALL
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'first_name' AS column_name FROM patients WHERE first_name IS NULL
UNION ALL
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'last_name' AS column_name FROM patients WHERE last_name IS NULL
UNION ALL
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'date_of_birth' AS column_name FROM patients WHERE date_of_birth IS NULL
UNION ALL
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'gender' AS column_name FROM patients WHERE gender IS NULL
UNION ALL
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'registration_date' AS column_name FROM patients WHERE registration_date IS NULL
UNION ALL
SELECT DISTINCT 'appointments' AS table_name, CAST(appointment_id AS VARCHAR) AS row_key, 'appointment_id' AS column_name FROM appointments WHERE appointment_id IS NULL
UNION ALL
SELECT DISTINCT 'appointments' AS table_name, CAST(appointment_id AS VARCHAR) AS row_key, 'patient_id' AS column_name FROM appointments WHERE patient_id IS NULL
UNION ALL
SELECT DISTINCT 'appointments' AS table_name, CAST(appointment_id AS VARCHAR) AS row_key, 'doctor_id' AS column_name FROM appointments WHERE doctor_id IS NULL
UNION ALL
SELECT DISTINCT 'appointments' AS table_name, CAST(appointment_id AS VARCHAR) AS row_key, 'appointment_date' AS column_name FROM appointments WHERE appointment_date IS NULL
UNION ALL
SELECT DISTINCT 'appointments' AS table_name, CAST(appointment_id AS VARCHAR) AS row_key, 'appointment_time' AS column_name FROM appointments WHERE appointment_time IS NULL
UNION ALL
SELECT DISTINCT 'appointments' AS table_name, CAST(appointment_id AS VARCHAR) AS row_key, 'status' AS column_name FROM appointments WHERE status IS NULL
UNION ALL
SELECT DISTINCT 'billing' AS table_name, CAST(bill_id AS VARCHAR) AS row_key, 'bill_id' AS column_name FROM billing WHERE bill_id IS NULL
UNION ALL
SELECT DISTINCT 'billing' AS table_name, CAST(bill_id AS VARCHAR) AS row_key, 'patient_id' AS column_name FROM billing WHERE patient_id IS NULL
UNION ALL
SELECT DISTINCT 'billing' AS table_name, CAST(bill_id AS VARCHAR) AS row_key, 'appointment_id' AS column_name FROM billing WHERE appointment_id IS NULL
UNION ALL
SELECT DISTINCT 'billing' AS table_name, CAST(bill_id AS VARCHAR) AS row_key, 'amount_eur' AS column_name FROM billing WHERE amount_eur IS NULL
UNION ALL
SELECT DISTINCT 'billing' AS table_name, CAST(bill_id AS VARCHAR) AS row_key, 'payment_method' AS column_name FROM billing WHERE payment_method IS NULL
UNION ALL
SELECT DISTINCT 'billing' AS table_name, CAST(bill_id AS VARCHAR) AS row_key, 'payment_status' AS column_name FROM billing WHERE payment_status IS NULL
UNION ALL
SELECT DISTINCT 'billing' AS table_name, CAST(bill_id AS VARCHAR) AS row_key, 'billing_date' AS column_name FROM billing WHERE billing_date IS NULL
UNION ALL
SELECT DISTINCT 'clinical_notes' AS table_name, CAST(note_id AS VARCHAR) AS row_key, 'note_id' AS column_name FROM clinical_notes WHERE note_id IS NULL
UNION ALL
SELECT DISTINCT 'clinical_notes' AS table_name, CAST(note_id AS VARCHAR) AS row_key, 'patient_id' AS column_name FROM clinical_notes WHERE patient_id IS NULL
UNION ALL
SELECT DISTINCT 'clinical_notes' AS table_name, CAST(note_id AS VARCHAR) AS row_key, 'doctor_id' AS column_name FROM clinical_notes WHERE doctor_id IS NULL
UNION ALL
SELECT DISTINCT 'clinical_notes' AS table_name, CAST(note_id AS VARCHAR) AS row_key, 'appointment_id' AS column_name FROM clinical_notes WHERE appointment_id IS NULL
UNION ALL
SELECT DISTINCT 'clinical_notes' AS table_name, CAST(note_id AS VARCHAR) AS row_key, 'visit_date' AS column_name FROM clinical_notes WHERE visit_date IS NULL
UNION ALL
SELECT DISTINCT 'clinical_notes' AS table_name, CAST(note_id AS VARCHAR) AS row_key, 'document' AS column_name FROM clinical_notes WHERE document IS NULL
UNION ALL
SELECT DISTINCT 'treatment_records' AS table_name, CAST(treatment_id AS VARCHAR) AS row_key, 'treatment_id' AS column_name FROM treatment_records WHERE treatment_id IS NULL
UNION ALL
SELECT DISTINCT 'treatment_records' AS table_name, CAST(treatment_id AS VARCHAR) AS row_key, 'patient_id' AS column_name FROM treatment_records WHERE patient_id IS NULL
UNION ALL
SELECT DISTINCT 'treatment_records' AS table_name, CAST(treatment_id AS VARCHAR) AS row_key, 'doctor_id' AS column_name FROM treatment_records WHERE doctor_id IS NULL
UNION ALL
SELECT DISTINCT 'treatment_records' AS table_name, CAST(treatment_id AS VARCHAR) AS row_key, 'appointment_id' AS column_name FROM treatment_records WHERE appointment_id IS NULL
UNION ALL
SELECT DISTINCT 'treatment_records' AS table_name, CAST(treatment_id AS VARCHAR) AS row_key, 'treatment_type' AS column_name FROM treatment_records WHERE treatment_type IS NULL
UNION ALL
SELECT DISTINCT 'treatment_records' AS table_name, CAST(treatment_id AS VARCHAR) AS row_key, 'document' AS column_name FROM treatment_records WHERE document IS NULL
UNION ALL
SELECT DISTINCT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key, 'lab_id' AS column_name FROM lab_results WHERE lab_id IS NULL
UNION ALL
SELECT DISTINCT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key, 'patient_id' AS column_name FROM lab_results WHERE patient_id IS NULL
UNION ALL
SELECT DISTINCT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key, 'doctor_id' AS column_name FROM lab_results WHERE doctor_id IS NULL
UNION ALL
SELECT DISTINCT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key, 'appointment_id' AS column_name FROM lab_results WHERE appointment_id IS NULL
UNION ALL
SELECT DISTINCT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key, 'test_type' AS column_name FROM lab_results WHERE test_type IS NULL
UNION ALL
SELECT DISTINCT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key, 'test_date' AS column_name FROM lab_results WHERE test_date IS NULL
UNION ALL
SELECT DISTINCT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key, 'document' AS column_name FROM lab_results WHERE document IS NULL
UNION ALL
SELECT DISTINCT 'document_collection_catalog' AS table_name, CAST(collection_name AS VARCHAR) AS row_key, 'collection_name' AS column_name FROM document_collection_catalog WHERE collection_name IS NULL
UNION ALL
SELECT DISTINCT 'document_collection_catalog' AS table_name, CAST(collection_name AS VARCHAR) AS row_key, 'business_reason' AS column_name FROM document_collection_catalog WHERE business_reason IS NULL
UNION ALL
SELECT DISTINCT 'document_collection_catalog' AS table_name, CAST(collection_name AS VARCHAR) AS row_key, 'example_document' AS column_name FROM document_collection_catalog WHERE example_document IS NULL
UNION ALL
SELECT DISTINCT 'document_collection_catalog' AS table_name, CAST(collection_name AS VARCHAR) AS row_key, 'modelling_choice' AS column_name FROM document_collection_catalog WHERE modelling_choice IS NULL

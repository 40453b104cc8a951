-- Text longer than its declared limit in characters.
SELECT DISTINCT 'departments' AS table_name, CAST(department_id AS VARCHAR) AS row_key, 'department_name' AS column_name, CAST(length(department_name) AS INTEGER) AS length FROM departments WHERE length(department_name) > 100
UNION ALL
SELECT DISTINCT 'departments' AS table_name, CAST(department_id AS VARCHAR) AS row_key, 'location' AS column_name, CAST(length(location) AS INTEGER) AS length FROM departments WHERE length(location) > 100
UNION ALL
SELECT DISTINCT 'departments' AS table_name, CAST(department_id AS VARCHAR) AS row_key, 'phone_extension' AS column_name, CAST(length(phone_extension) AS INTEGER) AS length FROM departments WHERE length(phone_extension) > 10
UNION ALL
SELECT DISTINCT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'first_name' AS column_name, CAST(length(first_name) AS INTEGER) AS length FROM doctors WHERE length(first_name) > 50
UNION ALL
SELECT DISTINCT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'last_name' AS column_name, CAST(length(last_name) AS INTEGER) AS length FROM doctors WHERE length(last_name) > 50
UNION ALL
SELECT DISTINCT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'specialization' AS column_name, CAST(length(specialization) AS INTEGER) AS length FROM doctors WHERE length(specialization) > 60
UNION ALL
SELECT DISTINCT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'phone' AS column_name, CAST(length(phone) AS INTEGER) AS length FROM doctors WHERE length(phone) > 25
UNION ALL
SELECT DISTINCT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'email' AS column_name, CAST(length(email) AS INTEGER) AS length FROM doctors WHERE length(email) > 100
UNION ALL
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'first_name' AS column_name, CAST(length(first_name) AS INTEGER) AS length FROM patients WHERE length(first_name) > 50
UNION ALL
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'last_name' AS column_name, CAST(length(last_name) AS INTEGER) AS length FROM patients WHERE length(last_name) > 50
UNION ALL
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'phone' AS column_name, CAST(length(phone) AS INTEGER) AS length FROM patients WHERE length(phone) > 25
UNION ALL
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'email' AS column_name, CAST(length(email) AS INTEGER) AS length FROM patients WHERE length(email) > 100
UNION ALL
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'address' AS column_name, CAST(length(address) AS INTEGER) AS length FROM patients WHERE length(address) > 255
UNION ALL
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'blood_type' AS column_name, CAST(length(blood_type) AS INTEGER) AS length FROM patients WHERE length(blood_type) > 3
UNION ALL
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'insurance_provider' AS column_name, CAST(length(insurance_provider) AS INTEGER) AS length FROM patients WHERE length(insurance_provider) > 60
UNION ALL
SELECT DISTINCT 'appointments' AS table_name, CAST(appointment_id AS VARCHAR) AS row_key, 'reason' AS column_name, CAST(length(reason) AS INTEGER) AS length FROM appointments WHERE length(reason) > 255
UNION ALL
SELECT DISTINCT 'clinical_notes' AS table_name, CAST(note_id AS VARCHAR) AS row_key, 'note_id' AS column_name, CAST(length(note_id) AS INTEGER) AS length FROM clinical_notes WHERE length(note_id) > 20
UNION ALL
SELECT DISTINCT 'treatment_records' AS table_name, CAST(treatment_id AS VARCHAR) AS row_key, 'treatment_id' AS column_name, CAST(length(treatment_id) AS INTEGER) AS length FROM treatment_records WHERE length(treatment_id) > 20
UNION ALL
SELECT DISTINCT 'treatment_records' AS table_name, CAST(treatment_id AS VARCHAR) AS row_key, 'treatment_type' AS column_name, CAST(length(treatment_type) AS INTEGER) AS length FROM treatment_records WHERE length(treatment_type) > 30
UNION ALL
SELECT DISTINCT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key, 'lab_id' AS column_name, CAST(length(lab_id) AS INTEGER) AS length FROM lab_results WHERE length(lab_id) > 20
UNION ALL
SELECT DISTINCT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key, 'test_type' AS column_name, CAST(length(test_type) AS INTEGER) AS length FROM lab_results WHERE length(test_type) > 50
UNION ALL
SELECT DISTINCT 'document_collection_catalog' AS table_name, CAST(collection_name AS VARCHAR) AS row_key, 'collection_name' AS column_name, CAST(length(collection_name) AS INTEGER) AS length FROM document_collection_catalog WHERE length(collection_name) > 50
UNION ALL
SELECT DISTINCT 'document_collection_catalog' AS table_name, CAST(collection_name AS VARCHAR) AS row_key, 'business_reason' AS column_name, CAST(length(business_reason) AS INTEGER) AS length FROM document_collection_catalog WHERE length(business_reason) > 255

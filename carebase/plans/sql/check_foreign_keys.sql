-- Orphans on the fourteen relationships.
SELECT DISTINCT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'department_id' AS column_name, department_id AS missing_id
FROM doctors WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'appointments' AS table_name, CAST(appointment_id AS VARCHAR) AS row_key, 'patient_id' AS column_name, patient_id AS missing_id
FROM appointments WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'appointments' AS table_name, CAST(appointment_id AS VARCHAR) AS row_key, 'doctor_id' AS column_name, doctor_id AS missing_id
FROM appointments WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'billing' AS table_name, CAST(bill_id AS VARCHAR) AS row_key, 'patient_id' AS column_name, patient_id AS missing_id
FROM billing WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'billing' AS table_name, CAST(bill_id AS VARCHAR) AS row_key, 'appointment_id' AS column_name, appointment_id AS missing_id
FROM billing WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointments WHERE appointment_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'clinical_notes' AS table_name, CAST(note_id AS VARCHAR) AS row_key, 'patient_id' AS column_name, patient_id AS missing_id
FROM clinical_notes WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'clinical_notes' AS table_name, CAST(note_id AS VARCHAR) AS row_key, 'doctor_id' AS column_name, doctor_id AS missing_id
FROM clinical_notes WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'clinical_notes' AS table_name, CAST(note_id AS VARCHAR) AS row_key, 'appointment_id' AS column_name, appointment_id AS missing_id
FROM clinical_notes WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointments WHERE appointment_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'treatment_records' AS table_name, CAST(treatment_id AS VARCHAR) AS row_key, 'patient_id' AS column_name, patient_id AS missing_id
FROM treatment_records WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'treatment_records' AS table_name, CAST(treatment_id AS VARCHAR) AS row_key, 'doctor_id' AS column_name, doctor_id AS missing_id
FROM treatment_records WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'treatment_records' AS table_name, CAST(treatment_id AS VARCHAR) AS row_key, 'appointment_id' AS column_name, appointment_id AS missing_id
FROM treatment_records WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointments WHERE appointment_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key, 'patient_id' AS column_name, patient_id AS missing_id
FROM lab_results WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key, 'doctor_id' AS column_name, doctor_id AS missing_id
FROM lab_results WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'lab_results' AS table_name, CAST(lab_id AS VARCHAR) AS row_key, 'appointment_id' AS column_name, appointment_id AS missing_id
FROM lab_results WHERE appointment_id IS NOT NULL AND appointment_id NOT IN (SELECT appointment_id FROM appointments WHERE appointment_id IS NOT NULL)

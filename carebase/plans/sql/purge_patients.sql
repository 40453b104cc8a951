-- Rows removed by the standalone purge calls, with everything that depends on them.
WITH t AS (SELECT DISTINCT purge.patient_id AS p FROM procedure_calls
           WHERE call = 'purge_patient' AND txn_id IS NULL AND purge.patient_id IS NOT NULL),
ga AS (SELECT DISTINCT appointment_id FROM appointments WHERE patient_id IN (SELECT p FROM t))
SELECT DISTINCT 'patients' AS table_name, CAST(patient_id AS VARCHAR) AS row_key FROM patients WHERE patient_id IN (SELECT p FROM t)
UNION SELECT 'appointments', CAST(appointment_id AS VARCHAR) FROM ga
UNION SELECT 'billing', CAST(bill_id AS VARCHAR) FROM billing
      WHERE patient_id IN (SELECT p FROM t) OR appointment_id IN (SELECT appointment_id FROM ga)
UNION SELECT 'clinical_notes', note_id FROM clinical_notes
      WHERE patient_id IN (SELECT p FROM t) OR appointment_id IN (SELECT appointment_id FROM ga)
UNION SELECT 'treatment_records', treatment_id FROM treatment_records
      WHERE patient_id IN (SELECT p FROM t) OR appointment_id IN (SELECT appointment_id FROM ga)
UNION SELECT 'lab_results', lab_id FROM lab_results
      WHERE patient_id IN (SELECT p FROM t) OR appointment_id IN (SELECT appointment_id FROM ga)

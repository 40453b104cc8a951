-- Patients born after 2026-07-01.
SELECT DISTINCT patient_id, date_of_birth FROM patients WHERE date_of_birth > DATE '2026-07-01'

-- Row counts of the eight main tables against a minimum of 100.
WITH c AS (
  SELECT 'departments' AS table_name, count(*) AS records FROM departments
  UNION ALL SELECT 'doctors', count(*) FROM doctors
  UNION ALL SELECT 'patients', count(*) FROM patients
  UNION ALL SELECT 'appointments', count(*) FROM appointments
  UNION ALL SELECT 'billing', count(*) FROM billing
  UNION ALL SELECT 'clinical_notes', count(*) FROM clinical_notes
  UNION ALL SELECT 'treatment_records', count(*) FROM treatment_records
  UNION ALL SELECT 'lab_results', count(*) FROM lab_results)
SELECT table_name, records, CASE WHEN records >= 100 THEN 'OK' ELSE 'Needs more data' END AS status FROM c

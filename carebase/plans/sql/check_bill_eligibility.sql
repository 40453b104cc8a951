-- Bills lacking a Completed appointment of the same patient, with the cause.
WITH b AS (SELECT DISTINCT bill_id, appointment_id, patient_id FROM billing)
SELECT DISTINCT ON (bill_id) bill_id, appointment_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM appointments a WHERE a.appointment_id = b.appointment_id) THEN 'missing_appointment'
       WHEN NOT EXISTS (SELECT 1 FROM appointments a WHERE a.appointment_id = b.appointment_id AND a.patient_id = b.patient_id) THEN 'patient_mismatch'
       ELSE 'not_completed' END AS cause
FROM b
WHERE NOT EXISTS (SELECT 1 FROM appointments a WHERE a.appointment_id = b.appointment_id AND a.patient_id = b.patient_id
                  AND lower(trim(a.status)) = 'completed')

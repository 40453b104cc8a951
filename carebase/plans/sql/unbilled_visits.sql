-- Completed visits that no bill names.
SELECT DISTINCT a.appointment_id, a.patient_id, a.doctor_id, a.appointment_date, p.department_name
FROM appointments a LEFT JOIN doctors d USING (doctor_id) LEFT JOIN departments p ON p.department_id = d.department_id
WHERE lower(trim(a.status)) = 'completed'
  AND NOT EXISTS (SELECT 1 FROM billing b WHERE b.appointment_id = a.appointment_id)

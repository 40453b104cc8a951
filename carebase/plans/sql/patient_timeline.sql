-- Every appointment with patient, doctor, department and each of its bills.
WITH a AS (SELECT DISTINCT * FROM appointments),
p AS (SELECT patient_id, min(first_name) AS fn, min(last_name) AS ln FROM patients GROUP BY patient_id),
b AS (SELECT DISTINCT * FROM billing)
SELECT a.patient_id, p.fn || ' ' || p.ln AS patient_name, a.appointment_id, a.appointment_date,
       a.appointment_time, a.status AS appointment_status, a.reason,
       d.first_name || ' ' || d.last_name AS doctor_name, dp.department_name, b.amount_eur, b.payment_status
FROM a JOIN p USING (patient_id)
JOIN doctors d ON d.doctor_id = a.doctor_id
JOIN departments dp ON dp.department_id = d.department_id
LEFT JOIN b ON b.appointment_id = a.appointment_id

-- Appointments on or after 2026-07-01, any status.
SELECT DISTINCT appointment_id, doctor_id, patient_id, appointment_date, appointment_time, status, reason
FROM appointments WHERE appointment_date >= DATE '2026-07-01'

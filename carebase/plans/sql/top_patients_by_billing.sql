-- The 15 patients with the most billed for their own appointments.
WITH a AS (SELECT DISTINCT appointment_id, patient_id FROM appointments),
b AS (SELECT DISTINCT * FROM billing),
p AS (SELECT patient_id, min(first_name) fn, min(last_name) ln, min(insurance_provider) ins FROM patients GROUP BY patient_id),
per AS (SELECT a.patient_id, count(DISTINCT a.appointment_id) AS appointments, CAST(sum(b.amount_eur) AS DECIMAL(18,2)) AS total
        FROM a JOIN b ON b.appointment_id = a.appointment_id GROUP BY a.patient_id)
SELECT per.patient_id, p.fn || ' ' || p.ln AS patient_name, p.ins AS insurance_provider, per.appointments,
       per.total AS total_billed_eur
FROM per JOIN p USING (patient_id)
ORDER BY total_billed_eur DESC NULLS LAST, patient_id ASC LIMIT 15

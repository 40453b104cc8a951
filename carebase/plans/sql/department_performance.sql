-- Doctors, visits, completed and no-show visits and billed revenue per department.
WITH a AS (SELECT DISTINCT appointment_id, doctor_id, status FROM appointments),
b AS (SELECT DISTINCT * FROM billing),
rev AS (SELECT appointment_id, sum(amount_eur) AS billed FROM b GROUP BY appointment_id),
d AS (SELECT DISTINCT doctor_id, department_id FROM doctors)
SELECT dp.department_id, dp.department_name,
       count(DISTINCT d.doctor_id) AS doctors,
       count(DISTINCT a.appointment_id) AS appointments,
       count(DISTINCT CASE WHEN lower(trim(a.status)) = 'completed' THEN a.appointment_id END) AS completed_appointments,
       count(DISTINCT CASE WHEN lower(trim(a.status)) = 'no-show' THEN a.appointment_id END) AS no_show_appointments,
       CAST(coalesce(sum(rev.billed), 0) AS DECIMAL(18,2)) AS revenue_eur
FROM departments dp
LEFT JOIN d ON d.department_id = dp.department_id
LEFT JOIN a ON a.doctor_id = d.doctor_id
LEFT JOIN rev ON rev.appointment_id = a.appointment_id
GROUP BY dp.department_id, dp.department_name

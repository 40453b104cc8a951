-- Visits, completed visits and billed revenue per department and calendar month.
WITH a AS (SELECT DISTINCT appointment_id, doctor_id, appointment_date, status FROM appointments),
b AS (SELECT DISTINCT * FROM billing),
rev AS (SELECT appointment_id, sum(amount_eur) AS billed FROM b GROUP BY appointment_id)
SELECT dp.department_id, strftime(a.appointment_date, '%Y-%m') AS month, count(*) AS appointments,
       count(*) FILTER (WHERE lower(trim(a.status)) = 'completed') AS completed,
       CAST(coalesce(sum(rev.billed), 0) AS DECIMAL(18,2)) AS revenue_eur
FROM a JOIN doctors d ON d.doctor_id = a.doctor_id
JOIN departments dp ON dp.department_id = d.department_id
LEFT JOIN rev ON rev.appointment_id = a.appointment_id
GROUP BY 1, 2

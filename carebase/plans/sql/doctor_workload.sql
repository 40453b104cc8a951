-- The 20 busiest doctors with completion rate and billed revenue.
WITH a AS (SELECT DISTINCT appointment_id, doctor_id, status FROM appointments),
b AS (SELECT DISTINCT * FROM billing),
rev AS (SELECT appointment_id, sum(amount_eur) AS billed FROM b GROUP BY appointment_id),
per AS (
  SELECT a.doctor_id, count(*) AS n, count(a.status) AS with_status,
         count(*) FILTER (WHERE lower(trim(a.status)) = 'completed') AS completed,
         sum(rev.billed) AS revenue
  FROM a LEFT JOIN rev USING (appointment_id) GROUP BY a.doctor_id)
SELECT d.doctor_id, d.first_name || ' ' || d.last_name AS doctor_name, dp.department_name,
       coalesce(per.n, 0) AS total_appointments,
       CASE WHEN per.with_status > 0
            THEN CAST(round(CAST(per.completed AS DECIMAL(20,0)) * 100 / CAST(per.with_status AS DECIMAL(20,0)), 2) AS DECIMAL(5,2)) END AS completed_pct,
       CAST(coalesce(per.revenue, 0) AS DECIMAL(18,2)) AS revenue_eur
FROM doctors d JOIN departments dp ON dp.department_id = d.department_id
LEFT JOIN per ON per.doctor_id = d.doctor_id
ORDER BY total_appointments DESC, revenue_eur DESC, d.doctor_id ASC
LIMIT 20

-- Visits per month with completed, cancelled and no-show counts, 24 earliest months.
WITH a AS (SELECT DISTINCT appointment_id, appointment_date, status FROM appointments)
SELECT strftime(appointment_date, '%Y-%m') AS appointment_month, count(*) AS appointments,
       count(*) FILTER (WHERE lower(trim(status)) = 'completed') AS completed,
       count(*) FILTER (WHERE lower(trim(status)) = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE lower(trim(status)) = 'no-show') AS no_show
FROM a GROUP BY 1 ORDER BY 1 LIMIT 24

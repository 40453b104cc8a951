WITH visits AS (
    SELECT DISTINCT appointment_id, patient_id, doctor_id, appointment_date
    FROM appointments WHERE lower(trim(status)) = 'completed'
), marked AS (
    SELECT *, CASE WHEN appointment_date - lag(appointment_date) OVER w > 30 THEN 1 ELSE 0 END AS starts
    FROM visits WINDOW w AS (PARTITION BY patient_id ORDER BY appointment_date, appointment_id)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY patient_id ORDER BY appointment_date, appointment_id) AS episode FROM marked
), labs AS (
    SELECT appointment_id, count(*) AS labs FROM (
        SELECT appointment_id FROM lab_results
        QUALIFY row_number() OVER (PARTITION BY lab_id ORDER BY test_date DESC, document DESC) = 1)
    GROUP BY appointment_id
), billed AS (
    SELECT appointment_id, sum(amount_eur) AS billed
    FROM (SELECT DISTINCT bill_id, appointment_id, amount_eur FROM billing) GROUP BY appointment_id
), episodes AS (
    SELECT patient_id, min(appointment_date) AS first_visit, max(appointment_date) AS last_visit,
           count(*) AS visits, count(DISTINCT doctor_id) AS doctors, coalesce(sum(labs), 0)::BIGINT AS labs,
           coalesce(sum(billed), 0)::DECIMAL(18,2) AS billed_eur
    FROM numbered LEFT JOIN labs USING (appointment_id) LEFT JOIN billed USING (appointment_id)
    GROUP BY patient_id, episode
)
SELECT *, (first_visit - lag(last_visit) OVER (PARTITION BY patient_id ORDER BY first_visit))::INTEGER AS days_since_previous
FROM episodes

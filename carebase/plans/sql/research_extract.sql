-- The visits of the extract with the patient_id that the written table replaces by a keyed hash.
WITH visits AS (
    SELECT DISTINCT appointment_id, patient_id, doctor_id, appointment_date, status FROM appointments
), people AS (
    SELECT patient_id, year(min(date_of_birth)) // 10 * 10 AS birth_decade,
           CASE lower(trim(min(gender))) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS gender,
           min(blood_type) AS blood_type
    FROM patients WHERE patient_id IN (SELECT patient_id FROM visits) GROUP BY patient_id
), subjects AS (
    SELECT * FROM people QUALIFY count(*) OVER (PARTITION BY birth_decade, gender, blood_type) >= 5
)
SELECT patient_id, birth_decade, gender, blood_type,
       appointment_date - min(appointment_date) OVER (PARTITION BY patient_id) AS day, department_name,
       CASE lower(trim(status)) WHEN 'completed' THEN 'Completed' WHEN 'scheduled' THEN 'Scheduled'
                                WHEN 'cancelled' THEN 'Cancelled' WHEN 'no-show' THEN 'No-show' END AS status
FROM visits JOIN subjects USING (patient_id) LEFT JOIN doctors USING (doctor_id) LEFT JOIN departments USING (department_id)

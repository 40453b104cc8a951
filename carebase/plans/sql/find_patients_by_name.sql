-- Patients named "Elze Valigorha" ignoring case, accents and trailing spaces.
WITH m AS (SELECT DISTINCT patient_id FROM patients
           WHERE lower(strip_accents(rtrim(first_name || ' ' || last_name))) = lower(strip_accents(rtrim('Elze Valigorha'))))
SELECT patient_id, min(first_name) AS first_name, min(last_name) AS last_name, min(date_of_birth) AS date_of_birth
FROM patients WHERE patient_id IN (SELECT patient_id FROM m) GROUP BY patient_id

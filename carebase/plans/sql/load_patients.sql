-- Patients that pass: required, length, gender, birth date not after 2026-07-01, unique key and email.
WITH r AS (SELECT DISTINCT * FROM patients),
a AS (SELECT r.*, CASE
        WHEN patient_id IS NULL OR first_name IS NULL OR last_name IS NULL OR date_of_birth IS NULL OR gender IS NULL
             OR registration_date IS NULL THEN 'required'
        WHEN length(first_name) > 50 OR length(last_name) > 50 OR coalesce(length(phone) > 25, false)
             OR coalesce(length(email) > 100, false) OR coalesce(length(address) > 255, false)
             OR coalesce(length(blood_type) > 3, false) OR coalesce(length(insurance_provider) > 60, false) THEN 'length'
        WHEN lower(trim(gender)) NOT IN ('male', 'female') THEN 'enum'
        WHEN date_of_birth > DATE '2026-07-01' THEN 'birth_date'
        WHEN patient_id IN (SELECT patient_id FROM r GROUP BY 1 HAVING count(*) > 1) THEN 'duplicate_key' END AS rule
      FROM r),
m AS (SELECT lower(strip_accents(rtrim(email))) AS k, min(patient_id) AS smallest FROM a WHERE rule IS NULL AND email IS NOT NULL GROUP BY 1)
SELECT patient_id, first_name, last_name, date_of_birth,
       CASE lower(trim(gender)) WHEN 'male' THEN 'Male' ELSE 'Female' END AS gender,
       phone, email, address, blood_type, insurance_provider, registration_date
FROM a LEFT JOIN m ON m.k = lower(strip_accents(rtrim(a.email)))
WHERE rule IS NULL AND NOT coalesce(patient_id > smallest, false)

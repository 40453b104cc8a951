-- Unique columns whose values clash across keys, ignoring case, accents and trailing spaces.
SELECT DISTINCT 'departments' AS table_name, 'department_name' AS column_name, CAST(department_id AS VARCHAR) AS row_key, CAST(department_name AS VARCHAR) AS value
FROM departments x WHERE department_name IS NOT NULL AND lower(strip_accents(rtrim(department_name))) IN (SELECT lower(strip_accents(rtrim(department_name))) FROM departments WHERE department_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT department_id) >= 2)
UNION ALL
SELECT DISTINCT 'doctors' AS table_name, 'email' AS column_name, CAST(doctor_id AS VARCHAR) AS row_key, CAST(email AS VARCHAR) AS value
FROM doctors x WHERE email IS NOT NULL AND lower(strip_accents(rtrim(email))) IN (SELECT lower(strip_accents(rtrim(email))) FROM doctors WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT doctor_id) >= 2)
UNION ALL
SELECT DISTINCT 'patients' AS table_name, 'email' AS column_name, CAST(patient_id AS VARCHAR) AS row_key, CAST(email AS VARCHAR) AS value
FROM patients x WHERE email IS NOT NULL AND lower(strip_accents(rtrim(email))) IN (SELECT lower(strip_accents(rtrim(email))) FROM patients WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT patient_id) >= 2)
UNION ALL
SELECT DISTINCT 'billing' AS table_name, 'appointment_id' AS column_name, CAST(bill_id AS VARCHAR) AS row_key, CAST(appointment_id AS VARCHAR) AS value
FROM billing x WHERE appointment_id IS NOT NULL AND appointment_id IN (SELECT appointment_id FROM billing WHERE appointment_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT bill_id) >= 2)

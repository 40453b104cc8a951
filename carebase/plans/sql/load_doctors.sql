-- Doctors that pass: required, length, non-negative experience, known department, unique key and email.
WITH r AS (SELECT DISTINCT * FROM doctors),
a AS (SELECT r.*, CASE
        WHEN doctor_id IS NULL OR first_name IS NULL OR last_name IS NULL OR specialization IS NULL OR department_id IS NULL THEN 'required'
        WHEN length(first_name) > 50 OR length(last_name) > 50 OR length(specialization) > 60
             OR coalesce(length(phone) > 25, false) OR coalesce(length(email) > 100, false) THEN 'length'
        WHEN coalesce(years_experience < 0, false) THEN 'non_negative'
        WHEN department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL) THEN 'orphan'
        WHEN doctor_id IN (SELECT doctor_id FROM r GROUP BY 1 HAVING count(*) > 1) THEN 'duplicate_key' END AS rule
      FROM r),
m AS (SELECT lower(strip_accents(rtrim(email))) AS k, min(doctor_id) AS smallest FROM a WHERE rule IS NULL AND email IS NOT NULL GROUP BY 1)
SELECT doctor_id, first_name, last_name, specialization, department_id, phone, email, years_experience
FROM a LEFT JOIN m ON m.k = lower(strip_accents(rtrim(a.email)))
WHERE rule IS NULL AND NOT coalesce(doctor_id > smallest, false)

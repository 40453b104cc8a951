-- Departments that pass: required, length, unique key, and a name unique among passing rows.
WITH r AS (SELECT DISTINCT * FROM departments),
a AS (SELECT r.*, CASE
        WHEN department_id IS NULL OR department_name IS NULL OR location IS NULL THEN 'required'
        WHEN length(department_name) > 100 OR length(location) > 100 OR coalesce(length(phone_extension) > 10, false) THEN 'length'
        WHEN department_id IN (SELECT department_id FROM r GROUP BY 1 HAVING count(*) > 1) THEN 'duplicate_key' END AS rule
      FROM r),
m AS (SELECT lower(strip_accents(rtrim(department_name))) AS k, min(department_id) AS smallest FROM a WHERE rule IS NULL GROUP BY 1)
SELECT department_id, department_name, location, phone_extension
FROM a LEFT JOIN m ON m.k = lower(strip_accents(rtrim(a.department_name)))
WHERE rule IS NULL AND NOT coalesce(department_id > smallest, false)

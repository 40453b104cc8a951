-- Whether each department and doctor is still referenced, and by how many rows.
WITH dref AS (SELECT department_id, count(DISTINCT doctor_id) AS n FROM doctors GROUP BY 1),
refs AS (
  SELECT doctor_id, count(DISTINCT appointment_id) AS n FROM appointments GROUP BY 1
  UNION ALL SELECT doctor_id, count(DISTINCT note_id) FROM clinical_notes GROUP BY 1
  UNION ALL SELECT doctor_id, count(DISTINCT treatment_id) FROM treatment_records GROUP BY 1
  UNION ALL SELECT doctor_id, count(DISTINCT lab_id) FROM lab_results GROUP BY 1),
docref AS (SELECT doctor_id, sum(n) AS n FROM refs GROUP BY 1)
SELECT 'departments' AS table_name, CAST(dp.department_id AS VARCHAR) AS row_key, coalesce(dref.n, 0) AS blocking_rows,
       coalesce(dref.n, 0) = 0 AS deletable
FROM (SELECT DISTINCT department_id FROM departments) dp LEFT JOIN dref USING (department_id)
UNION ALL
SELECT 'doctors', CAST(d.doctor_id AS VARCHAR), CAST(coalesce(docref.n, 0) AS BIGINT), coalesce(docref.n, 0) = 0
FROM (SELECT DISTINCT doctor_id FROM doctors) d LEFT JOIN docref USING (doctor_id)

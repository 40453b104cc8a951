-- Rows written per partition of the clustered layouts.
SELECT 'appointments' AS table_name, CAST(year(appointment_date) AS VARCHAR) AS partition_value, count(*) AS rows
FROM appointments GROUP BY 2
UNION ALL
SELECT 'lab_results', test_type, count(*) FROM lab_results GROUP BY 2
UNION ALL
SELECT 'clinical_notes', CASE WHEN coalesce(CASE WHEN json_valid(document)
                                              THEN json_extract_string(document, '$.follow_up_required') = 'true' END, false)
                              THEN '1' ELSE '0' END, count(*)
FROM clinical_notes GROUP BY 2

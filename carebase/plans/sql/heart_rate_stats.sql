-- Count, mean, minimum and maximum of heart rates recorded in current notes.
WITH n AS (SELECT * FROM clinical_notes QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY visit_date DESC, document DESC) = 1),
w AS (SELECT CASE WHEN json_valid(document) THEN document END AS document FROM n),
v AS (SELECT coalesce(json_type(document) = 'OBJECT', false) AS obj, document FROM w),
h AS (SELECT obj AND coalesce(json_exists(document, '$.vitals.heart_rate_bpm'), false) AS present,
             CASE WHEN obj THEN json_type(document, '$.vitals.heart_rate_bpm') END AS t,
             CASE WHEN obj THEN json_extract_string(document, '$.vitals.heart_rate_bpm') END AS s FROM v),
u AS (SELECT present, CASE WHEN t = 'UBIGINT' THEN TRY_CAST(s AS INTEGER)
                           WHEN t = 'VARCHAR' AND regexp_full_match(s, '[0-9]+') THEN TRY_CAST(s AS INTEGER) END AS x FROM h)
SELECT count(*) FILTER (WHERE present) AS notes_with_heart_rate,
       CAST(round(avg(CAST(x AS DECIMAL(20,0))), 1) AS DECIMAL(10,1)) AS average_heart_rate,
       CAST(min(x) AS BIGINT) AS min_heart_rate, CAST(max(x) AS BIGINT) AS max_heart_rate
FROM u

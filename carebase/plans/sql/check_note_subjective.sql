-- Note objects without a top-level subjective key.
WITH d AS (SELECT DISTINCT note_id, document FROM clinical_notes),
v AS (SELECT note_id, document, CASE WHEN json_valid(document) THEN document END AS jd FROM d)
SELECT note_id, document FROM v WHERE json_type(jd) = 'OBJECT' AND NOT json_exists(jd, '$.subjective')

-- Subjective text, doctor comment and follow-up weeks of each current note.
WITH n AS (SELECT * FROM clinical_notes QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY visit_date DESC, document DESC) = 1),
w AS (SELECT note_id, CASE WHEN json_valid(document) THEN document END AS document FROM n),
v AS (SELECT note_id, document, coalesce(json_type(document) = 'OBJECT', false) AS obj FROM w)
SELECT note_id, CASE WHEN obj THEN json_extract_string(document, '$.subjective') END AS subjective,
       CASE WHEN obj THEN json_extract_string(document, '$.doctor_comment') END AS updated_comment,
       CASE WHEN obj THEN json_extract_string(document, '$.follow_up_weeks') END AS follow_up_weeks
FROM v

-- The three newest current notes of every patient.
WITH n AS (SELECT * FROM clinical_notes QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY visit_date DESC, document DESC) = 1),
r AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY visit_date DESC, note_id DESC) <= 3)
SELECT patient_id, note_id, visit_date,
       CASE WHEN json_valid(document) THEN json_extract_string(document, '$.subjective') END AS subjective_note,
       CASE WHEN json_valid(document) THEN json_extract_string(document, '$.vitals.blood_pressure') END AS blood_pressure,
       CASE WHEN json_valid(document) THEN json_extract_string(document, '$.vitals.heart_rate_bpm') END AS heart_rate_bpm,
       CASE WHEN json_valid(document) THEN json_extract_string(document, '$.doctor_comment') END AS doctor_comment
FROM r

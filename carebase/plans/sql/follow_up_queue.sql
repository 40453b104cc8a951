-- The 15 newest notes flagged for follow-up, with patient, doctor and vitals.
WITH n AS (SELECT * FROM clinical_notes QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY visit_date DESC, document DESC) = 1),
v AS (SELECT n.* REPLACE (CASE WHEN json_valid(document) THEN document END AS document), json_valid(document) AS ok FROM n),
f AS (SELECT v.*,
        CASE WHEN ok THEN json_extract_string(document, '$.follow_up_required') END AS fu,
        CASE WHEN ok THEN json_type(document, '$.vitals.heart_rate_bpm') END AS hr_type,
        CASE WHEN ok THEN json_extract_string(document, '$.vitals.heart_rate_bpm') END AS hr_text
      FROM v),
p AS (SELECT patient_id, min(first_name) fn, min(last_name) ln FROM patients GROUP BY patient_id)
SELECT f.note_id, f.patient_id, p.fn || ' ' || p.ln AS patient_name, f.visit_date,
       d.first_name || ' ' || d.last_name AS doctor_name,
       json_extract_string(f.document, '$.vitals.blood_pressure') AS blood_pressure,
       CASE WHEN hr_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(hr_text AS INTEGER)
            WHEN hr_type = 'VARCHAR' AND regexp_full_match(hr_text, '[0-9]+') THEN TRY_CAST(hr_text AS INTEGER) END AS heart_rate_bpm,
       json_extract_string(f.document, '$.follow_up_weeks') AS follow_up_weeks,
       json_extract_string(f.document, '$.doctor_comment') AS doctor_comment
FROM f JOIN p USING (patient_id) JOIN doctors d ON d.doctor_id = f.doctor_id
WHERE f.fu = 'true'
ORDER BY f.visit_date DESC, f.note_id ASC LIMIT 15

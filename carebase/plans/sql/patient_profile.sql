-- One profile row per patient with visit, document and billing totals.
WITH p AS (SELECT patient_id, min(first_name) fn, min(last_name) ln, min(gender) gender, min(date_of_birth) dob,
                  min(blood_type) bt, min(insurance_provider) ins FROM patients GROUP BY patient_id),
n AS (SELECT * FROM clinical_notes QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY visit_date DESC, document DESC) = 1),
l AS (SELECT * FROM lab_results QUALIFY row_number() OVER (PARTITION BY lab_id ORDER BY test_date DESC, document DESC) = 1),
b AS (SELECT DISTINCT * FROM billing)
SELECT p.patient_id, p.fn || ' ' || p.ln AS patient_name, p.gender, p.dob AS date_of_birth, p.bt AS blood_type,
       p.ins AS insurance_provider,
       (SELECT count(DISTINCT appointment_id) FROM appointments a WHERE a.patient_id = p.patient_id) AS total_appointments,
       (SELECT count(*) FROM n WHERE n.patient_id = p.patient_id) AS clinical_notes,
       (SELECT count(DISTINCT treatment_id) FROM treatment_records t WHERE t.patient_id = p.patient_id) AS treatment_records,
       (SELECT count(*) FROM l WHERE l.patient_id = p.patient_id) AS lab_results,
       CAST(coalesce((SELECT sum(amount_eur) FROM b WHERE b.patient_id = p.patient_id), 0) AS DECIMAL(18,2)) AS total_billed_eur,
       (SELECT max(visit_date) FROM n WHERE n.patient_id = p.patient_id) AS latest_clinical_note_date,
       (SELECT max(test_date) FROM l WHERE l.patient_id = p.patient_id) AS latest_lab_test_date
FROM p

-- Appointments that pass, with canonical status and zero-padded time.
WITH r AS (SELECT DISTINCT * FROM appointments),
t AS (SELECT r.*, regexp_extract(appointment_time, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', ['h', 'm', 'x', 's']) AS p,
             regexp_matches(appointment_time, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$') AS tm FROM r),
u AS (SELECT t.*, CASE WHEN tm THEN TRY_CAST(p.h AS INT) END AS hh, CASE WHEN tm THEN TRY_CAST(p.m AS INT) END AS mi,
             CASE WHEN tm THEN CASE WHEN p.s = '' THEN 0 ELSE TRY_CAST(p.s AS INT) END END AS ss FROM t),
a AS (SELECT u.*, CASE
        WHEN appointment_id IS NULL OR patient_id IS NULL OR doctor_id IS NULL OR appointment_date IS NULL
             OR appointment_time IS NULL OR status IS NULL THEN 'required'
        WHEN coalesce(length(reason) > 255, false) THEN 'length'
        WHEN lower(trim(status)) NOT IN ('completed', 'scheduled', 'cancelled', 'no-show') THEN 'enum'
        WHEN NOT tm OR hh > 23 OR mi > 59 OR ss > 59 THEN 'time'
        WHEN patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) THEN 'orphan_patient'
        WHEN doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL) THEN 'orphan_doctor'
        WHEN appointment_id IN (SELECT appointment_id FROM r GROUP BY 1 HAVING count(*) > 1) THEN 'duplicate_key' END AS rule
      FROM u)
SELECT appointment_id, patient_id, doctor_id, appointment_date, printf('%02d:%02d:%02d', hh, mi, ss) AS appointment_time,
       CASE lower(trim(status)) WHEN 'completed' THEN 'Completed' WHEN 'scheduled' THEN 'Scheduled'
            WHEN 'cancelled' THEN 'Cancelled' ELSE 'No-show' END AS status, reason
FROM a WHERE rule IS NULL

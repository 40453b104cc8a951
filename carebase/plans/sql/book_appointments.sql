-- Standalone bookings in request order: the earliest valid request for a free slot wins it.
WITH c AS (SELECT DISTINCT ON (request_seq) * FROM procedure_calls WHERE call = 'book_appointment' AND txn_id IS NULL),
r AS (SELECT request_seq, booking.patient_id AS p, booking.doctor_id AS d, booking.appointment_date AS dt,
             CASE WHEN regexp_matches(booking.appointment_time, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$') AND TRY_CAST(regexp_extract(booking.appointment_time, '^([0-9]{1,2})', 1) AS INT) <= 23 AND TRY_CAST(regexp_extract(booking.appointment_time, '^[0-9]{1,2}:([0-9]{2})', 1) AS INT) <= 59 AND coalesce(TRY_CAST(regexp_extract(booking.appointment_time, '^[0-9]{1,2}:[0-9]{2}:([0-9]{2})$', 1) AS INT), 0) <= 59 THEN printf('%02d:%02d:%02d', TRY_CAST(regexp_extract(booking.appointment_time, '^([0-9]{1,2})', 1) AS INT), TRY_CAST(regexp_extract(booking.appointment_time, '^[0-9]{1,2}:([0-9]{2})', 1) AS INT), coalesce(TRY_CAST(regexp_extract(booking.appointment_time, '^[0-9]{1,2}:[0-9]{2}:([0-9]{2})$', 1) AS INT), 0)) END AS t FROM c),
held AS (SELECT DISTINCT doctor_id, appointment_date, CASE WHEN regexp_matches(appointment_time, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$') AND TRY_CAST(regexp_extract(appointment_time, '^([0-9]{1,2})', 1) AS INT) <= 23 AND TRY_CAST(regexp_extract(appointment_time, '^[0-9]{1,2}:([0-9]{2})', 1) AS INT) <= 59 AND coalesce(TRY_CAST(regexp_extract(appointment_time, '^[0-9]{1,2}:[0-9]{2}:([0-9]{2})$', 1) AS INT), 0) <= 59 THEN printf('%02d:%02d:%02d', TRY_CAST(regexp_extract(appointment_time, '^([0-9]{1,2})', 1) AS INT), TRY_CAST(regexp_extract(appointment_time, '^[0-9]{1,2}:([0-9]{2})', 1) AS INT), coalesce(TRY_CAST(regexp_extract(appointment_time, '^[0-9]{1,2}:[0-9]{2}:([0-9]{2})$', 1) AS INT), 0)) END AS t FROM appointments
         WHERE lower(trim(status)) IN ('scheduled', 'completed')),
v AS (SELECT r.*, CASE
        WHEN p IS NULL OR p NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) THEN 'unknown_patient'
        WHEN d IS NULL OR d NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL) THEN 'unknown_doctor'
        WHEN dt IS NULL OR t IS NULL THEN 'invalid'
        WHEN EXISTS (SELECT 1 FROM held h WHERE h.doctor_id = r.d AND h.appointment_date = r.dt AND h.t = r.t) THEN 'slot_taken'
        END AS reason0 FROM r),
w AS (SELECT v.*, CASE WHEN reason0 IS NULL AND row_number() OVER (PARTITION BY d, dt, t, reason0 IS NULL ORDER BY request_seq) > 1
                       THEN 'slot_taken' ELSE reason0 END AS reason FROM v)
SELECT request_seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(appointment_id) FROM appointments)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_seq) END AS appointment_id
FROM w

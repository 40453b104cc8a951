-- Slots held by two or more Scheduled or Completed appointments.
WITH a AS (SELECT DISTINCT appointment_id, doctor_id, appointment_date, appointment_time, status FROM appointments
           WHERE lower(trim(status)) IN ('scheduled', 'completed')),
t AS (SELECT *, regexp_extract(appointment_time, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', ['h', 'm', 'x', 's']) AS parts
      FROM a WHERE regexp_matches(appointment_time, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$')),
v AS (SELECT *, CAST(parts.h AS INT) AS hh, CAST(parts.m AS INT) AS mm,
             CASE WHEN parts.s = '' THEN 0 ELSE CAST(parts.s AS INT) END AS ss FROM t),
s AS (SELECT doctor_id, appointment_date, printf('%02d:%02d:%02d', hh, mm, ss) AS appointment_time, appointment_id
      FROM v WHERE hh <= 23 AND mm <= 59 AND ss <= 59)
SELECT doctor_id, appointment_date, appointment_time, count(*) AS holders, list_sort(list(appointment_id)) AS appointment_ids
FROM s GROUP BY 1, 2, 3 HAVING count(*) >= 2

-- Standalone registrations in request order: the first valid registration of an id wins.
WITH c AS (SELECT DISTINCT ON (request_seq) * FROM procedure_calls WHERE call = 'register_patient' AND txn_id IS NULL),
r AS (SELECT request_seq, registration.* FROM c),
v AS (SELECT r.*, CASE
        WHEN patient_id IS NULL OR first_name IS NULL OR last_name IS NULL OR date_of_birth IS NULL OR gender IS NULL
             OR lower(trim(gender)) NOT IN ('male', 'female') OR date_of_birth > DATE '2026-07-01' THEN 'invalid_patient'
        WHEN patient_id IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) THEN 'duplicate_patient' END AS reason0
      FROM r),
w AS (SELECT v.*, CASE WHEN reason0 IS NULL AND row_number() OVER (PARTITION BY patient_id, reason0 IS NULL ORDER BY request_seq) > 1
                       THEN 'duplicate_patient' ELSE reason0 END AS reason FROM v)
SELECT request_seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason, patient_id FROM w

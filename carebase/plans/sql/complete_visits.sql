-- Standalone visit completions in request order, with the bill each accepted one writes.
WITH c AS (SELECT DISTINCT ON (request_seq) * FROM procedure_calls WHERE call = 'complete_visit' AND txn_id IS NULL),
r AS (SELECT request_seq, completion.appointment_id AS a, completion.amount_eur AS amt, completion.payment_method AS m FROM c),
v AS (SELECT r.*, CASE
        WHEN amt IS NULL OR amt < 0 THEN 'invalid_amount'
        WHEN m IS NULL OR lower(trim(m)) NOT IN ('insurance', 'credit card', 'cash', 'bank transfer') THEN 'invalid_method'
        WHEN a IS NULL OR a NOT IN (SELECT appointment_id FROM appointments WHERE appointment_id IS NOT NULL) THEN 'unknown_appointment'
        END AS reason FROM r),
ex AS (SELECT appointment_id, min(bill_id) AS b FROM billing GROUP BY 1),
firsts AS (SELECT a, min(request_seq) AS f FROM v WHERE reason IS NULL GROUP BY a),
newb AS (SELECT firsts.a, (SELECT max(bill_id) FROM billing) + row_number() OVER (ORDER BY f) AS nb
         FROM firsts LEFT JOIN ex ON ex.appointment_id = firsts.a WHERE ex.b IS NULL)
SELECT request_seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason, v.a AS appointment_id,
       CASE WHEN reason IS NULL THEN coalesce(ex.b, newb.nb) END AS bill_id
FROM v LEFT JOIN ex ON ex.appointment_id = v.a LEFT JOIN newb ON newb.a = v.a

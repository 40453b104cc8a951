-- Calls per hour of submission and call kind, once per request_seq.
WITH c AS (SELECT DISTINCT ON (request_seq) * FROM procedure_calls)
SELECT date_trunc('hour', submitted_at) AS hour, call, count(*) AS calls, count(txn_id) AS transactional
FROM c GROUP BY 1, 2

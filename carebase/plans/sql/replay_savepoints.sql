-- Calls that take effect: standalone calls and surviving calls of committed transactions.
WITH c AS (SELECT DISTINCT ON (request_seq) * FROM procedure_calls),
sp AS (SELECT r.txn_id, r.request_seq AS r_seq,
              (SELECT max(s.request_seq) FROM c s WHERE s.txn_id = r.txn_id AND s.call = 'savepoint'
                  AND s.savepoint_name = r.savepoint_name AND s.request_seq < r.request_seq) AS s_seq
       FROM c r WHERE r.call = 'rollback_to' AND r.txn_id IS NOT NULL),
undone AS (SELECT DISTINCT x.request_seq FROM c x JOIN sp ON sp.txn_id = x.txn_id
           WHERE sp.s_seq IS NOT NULL AND x.request_seq > sp.s_seq AND x.request_seq < sp.r_seq),
t AS (SELECT txn_id, min(request_seq) FILTER (WHERE call = 'commit') AS cm,
             min(request_seq) FILTER (WHERE call = 'rollback') AS rb FROM c WHERE txn_id IS NOT NULL GROUP BY 1),
ok AS (SELECT txn_id FROM t WHERE cm IS NOT NULL AND (rb IS NULL OR rb > cm))
SELECT request_seq, txn_id, call, submitted_at FROM c
WHERE txn_id IS NULL AND call NOT IN ('savepoint', 'rollback_to', 'commit', 'rollback')
UNION ALL
SELECT request_seq, txn_id, call, submitted_at FROM c
WHERE txn_id IN (SELECT txn_id FROM ok) AND call NOT IN ('savepoint', 'rollback_to', 'commit', 'rollback')
  AND request_seq NOT IN (SELECT request_seq FROM undone)

-- Outcome, surviving non-marker calls and last sequence number of every transaction.
WITH c AS (SELECT DISTINCT ON (request_seq) * FROM procedure_calls WHERE txn_id IS NOT NULL),
sp AS (SELECT r.txn_id, r.request_seq AS r_seq,
              (SELECT max(s.request_seq) FROM c s WHERE s.txn_id = r.txn_id AND s.call = 'savepoint'
                  AND s.savepoint_name = r.savepoint_name AND s.request_seq < r.request_seq) AS s_seq
       FROM c r WHERE r.call = 'rollback_to'),
undone AS (SELECT DISTINCT x.request_seq FROM c x JOIN sp ON sp.txn_id = x.txn_id
           WHERE sp.s_seq IS NOT NULL AND x.request_seq > sp.s_seq AND x.request_seq < sp.r_seq),
t AS (SELECT txn_id, min(request_seq) FILTER (WHERE call = 'commit') AS cm,
             min(request_seq) FILTER (WHERE call = 'rollback') AS rb,
             count(*) FILTER (WHERE call NOT IN ('savepoint', 'rollback_to', 'commit', 'rollback')
                              AND request_seq NOT IN (SELECT request_seq FROM undone)) AS effective_calls,
             max(request_seq) AS last_seq
      FROM c GROUP BY txn_id)
SELECT txn_id, CASE WHEN rb IS NOT NULL AND (cm IS NULL OR rb < cm) THEN 'rolled_back'
                    WHEN cm IS NOT NULL THEN 'committed' ELSE 'open' END AS outcome,
       effective_calls, last_seq
FROM t

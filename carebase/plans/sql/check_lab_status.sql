-- Lab objects without a top-level status key.
WITH d AS (SELECT DISTINCT lab_id, document FROM lab_results),
v AS (SELECT lab_id, document, CASE WHEN json_valid(document) THEN document END AS jd FROM d)
SELECT lab_id, document FROM v WHERE json_type(jd) = 'OBJECT' AND NOT json_exists(jd, '$.status')

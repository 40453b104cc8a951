-- Unpaid and partly paid bills per insurer and payment status.
WITH b AS (SELECT DISTINCT bill_id, patient_id, amount_eur, payment_status FROM billing),
p AS (SELECT patient_id, min(insurance_provider) ins FROM patients GROUP BY patient_id),
s AS (SELECT b.*, CASE lower(trim(payment_status)) WHEN 'pending' THEN 'Pending' WHEN 'overdue' THEN 'Overdue'
                     WHEN 'partially paid' THEN 'Partially Paid' END AS st FROM b)
SELECT p.ins AS insurance_provider, s.st AS payment_status, count(*) AS bills,
       CAST(coalesce(sum(s.amount_eur), 0) AS DECIMAL(18,2)) AS amount_eur
FROM s LEFT JOIN p USING (patient_id) WHERE s.st IS NOT NULL GROUP BY 1, 2

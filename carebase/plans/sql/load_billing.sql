-- Bills that pass, with canonical payment method and status.
WITH r AS (SELECT DISTINCT * FROM billing),
a AS (SELECT r.*, CASE
        WHEN bill_id IS NULL OR patient_id IS NULL OR appointment_id IS NULL OR amount_eur IS NULL OR payment_method IS NULL
             OR payment_status IS NULL OR billing_date IS NULL THEN 'required'
        WHEN amount_eur < 0 THEN 'non_negative'
        WHEN lower(trim(payment_method)) NOT IN ('insurance', 'credit card', 'cash', 'bank transfer')
             OR lower(trim(payment_status)) NOT IN ('paid', 'pending', 'overdue', 'partially paid') THEN 'enum'
        WHEN patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) THEN 'orphan_patient'
        WHEN appointment_id NOT IN (SELECT appointment_id FROM appointments WHERE appointment_id IS NOT NULL) THEN 'orphan_appointment'
        WHEN bill_id IN (SELECT bill_id FROM r GROUP BY 1 HAVING count(*) > 1) THEN 'duplicate_key'
        WHEN EXISTS (SELECT 1 FROM r x WHERE x.appointment_id = r.appointment_id AND x.bill_id < r.bill_id) THEN 'duplicate_appointment'
        END AS rule
      FROM r)
SELECT bill_id, patient_id, appointment_id, amount_eur,
       CASE lower(trim(payment_method)) WHEN 'insurance' THEN 'Insurance' WHEN 'credit card' THEN 'Credit Card'
            WHEN 'cash' THEN 'Cash' ELSE 'Bank Transfer' END AS payment_method,
       CASE lower(trim(payment_status)) WHEN 'paid' THEN 'Paid' WHEN 'pending' THEN 'Pending'
            WHEN 'overdue' THEN 'Overdue' ELSE 'Partially Paid' END AS payment_status, billing_date
FROM a WHERE rule IS NULL

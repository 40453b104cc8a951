-- Negative experience and negative bill amounts.
SELECT DISTINCT 'doctors' AS table_name, CAST(doctor_id AS VARCHAR) AS row_key, 'years_experience' AS column_name, CAST(years_experience AS VARCHAR) AS value FROM doctors WHERE years_experience < 0
UNION ALL
SELECT DISTINCT 'billing', CAST(bill_id AS VARCHAR), 'amount_eur', CAST(amount_eur AS VARCHAR) FROM billing WHERE amount_eur < 0

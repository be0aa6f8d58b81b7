SELECT transaction_id, user_id, transaction_type, amount,
       (amount > 10000 OR (transaction_type = 'INTERNATIONAL' AND amount > 5000)) AS is_flagged,
       CASE WHEN amount > 10000 THEN 'large' WHEN is_flagged THEN 'large_international' END AS flag_reason
FROM stored_transactions

SELECT transaction_id, user_id, currency, transaction_time,
       CASE WHEN transaction_type = 'DEPOSIT' THEN amount
            WHEN transaction_type IN ('WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'INTERNATIONAL') THEN -amount
            ELSE 0 END AS signed_amount,
       (sum(signed_amount) OVER account)::DECIMAL(29, 4) AS net_flow
FROM stored_transactions
WHERE status = 'COMPLETED'
WINDOW account AS (PARTITION BY user_id, currency ORDER BY transaction_time, transaction_id)

WITH moved AS (SELECT * FROM stored_transactions WHERE status = 'COMPLETED' AND amount > 0)
SELECT d.transaction_id AS deposit_id, d.user_id, d.currency, d.transaction_time AS deposit_time,
       d.amount AS deposit_amount, count(*) AS outflows, sum(o.amount)::DECIMAL(29, 4) AS outflow_amount
FROM moved d
JOIN moved o ON o.user_id = d.user_id AND o.currency = d.currency
            AND o.transaction_time BETWEEN d.transaction_time AND d.transaction_time + INTERVAL 24 HOURS
WHERE d.transaction_type = 'DEPOSIT' AND o.transaction_type IN ('WITHDRAWAL', 'TRANSFER', 'INTERNATIONAL')
GROUP BY ALL
HAVING sum(o.amount) >= 0.9 * d.amount

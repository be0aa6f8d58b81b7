SELECT user_id, currency, transaction_time::DATE AS event_date, count(*) AS num_transactions,
       sum(amount)::DECIMAL(29, 4) AS total_amount, max(amount) AS max_amount,
       min(transaction_time) AS first_time, max(transaction_time) AS last_time
FROM stored_transactions
WHERE status = 'COMPLETED' AND amount > 0
  AND NOT (amount > 10000 OR (transaction_type = 'INTERNATIONAL' AND amount > 5000))
GROUP BY ALL
HAVING num_transactions >= 2 AND total_amount > 10000

SELECT hour(transaction_time)::INT AS hour, count(*) AS num_transactions,
       sum(amount)::DECIMAL(29, 4) AS total_amount, avg(amount) AS avg_transaction_size,
       isodow(transaction_time) >= 6 AS is_weekend
FROM stored_transactions JOIN stored_times ON transaction_time = event_time
WHERE status = 'COMPLETED'
GROUP BY ALL
ORDER BY hour, is_weekend

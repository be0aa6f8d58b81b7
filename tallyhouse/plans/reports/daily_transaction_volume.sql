SELECT year(transaction_time)::INT AS year, month(transaction_time)::INT AS month,
       day(transaction_time)::INT AS day, count(*) AS num_transactions,
       sum(amount)::DECIMAL(29, 4) AS total_amount, currency, transaction_type
FROM stored_transactions JOIN stored_times ON transaction_time = event_time
WHERE status = 'COMPLETED'
GROUP BY ALL
ORDER BY year, month, day, currency, transaction_type

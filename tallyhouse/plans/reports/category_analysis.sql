SELECT coalesce(category, 'UNCATEGORIZED') AS category, count(*) AS num_transactions,
       sum(amount)::DECIMAL(29, 4) AS total_amount, avg(amount) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       year(transaction_time)::INT AS year, month(transaction_time)::INT AS month
FROM stored_transactions JOIN stored_times ON transaction_time = event_time
WHERE status = 'COMPLETED'
GROUP BY ALL
ORDER BY year, month, total_amount DESC, 1

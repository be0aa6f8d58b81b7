SELECT year(transaction_time)::INT AS year, month(transaction_time)::INT AS month,
       day(transaction_time)::INT AS day, count(*) AS flagged_count,
       sum(amount)::DECIMAL(29, 4) AS flagged_amount, transaction_type
FROM stored_transactions JOIN stored_times ON transaction_time = event_time
WHERE amount > 10000 OR (transaction_type = 'INTERNATIONAL' AND amount > 5000)
GROUP BY ALL
ORDER BY year, month, day, transaction_type

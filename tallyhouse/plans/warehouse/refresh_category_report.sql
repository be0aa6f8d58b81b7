SELECT year(transaction_time)::INT AS year, month(transaction_time)::INT AS month,
       coalesce(category, 'UNCATEGORIZED') AS category, count(*) AS num_transactions,
       sum(amount)::DECIMAL(29, 4) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM ${corrected_facts}
WHERE status = 'COMPLETED'
GROUP BY ALL

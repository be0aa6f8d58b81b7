SELECT user_id, count(*) AS total_transactions,
       count(*) FILTER (status = 'COMPLETED') AS successful_transactions,
       count(*) FILTER (status = 'FAILED') AS failed_transactions,
       count(*) FILTER (amount > 10000 OR (transaction_type = 'INTERNATIONAL' AND amount > 5000))
           AS flagged_transactions,
       sum(amount)::DECIMAL(29, 4) AS total_amount,
       max(transaction_time) AS latest_transaction, min(transaction_time) AS first_transaction
FROM stored_transactions
GROUP BY ALL

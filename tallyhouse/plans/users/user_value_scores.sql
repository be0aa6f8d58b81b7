SELECT user_id, max(transaction_time) AS latest_transaction, count(*) AS num_transactions,
       sum(amount)::DECIMAL(29, 4) AS total_amount,
       (1 + 5 * (rank() OVER (ORDER BY latest_transaction) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY num_transactions) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INT AS amount_score
FROM stored_transactions
WHERE status = 'COMPLETED'
GROUP BY user_id

SELECT transaction_id, user_id, transaction_time, count(*) OVER recent AS window_count,
       count(*) FILTER (status = 'FAILED') OVER recent AS window_failed,
       (sum(amount) OVER recent)::DECIMAL(29, 4) AS window_amount
FROM stored_transactions
WINDOW recent AS (PARTITION BY user_id ORDER BY transaction_time RANGE INTERVAL 10 MINUTES PRECEDING)
QUALIFY window_count >= 5

WITH payments AS (
    SELECT *, transaction_time <= lag(transaction_time) OVER charge + INTERVAL 60 SECONDS AS repeats
    FROM stored_transactions
    WHERE transaction_type = 'PAYMENT' AND status = 'COMPLETED' AND amount > 0 AND merchant_id IS NOT NULL
    WINDOW charge AS (PARTITION BY user_id, merchant_id, currency, amount ORDER BY transaction_time, transaction_id)
)
SELECT transaction_id, user_id, merchant_id, currency, amount,
       last_value(if(repeats, NULL, transaction_id) IGNORE NULLS) OVER chain AS original_id,
       (epoch_us(transaction_time) - max(if(repeats, NULL, epoch_us(transaction_time))) OVER chain) / 1e6
           AS seconds_after
FROM payments
WINDOW chain AS (PARTITION BY user_id, merchant_id, currency, amount ORDER BY transaction_time, transaction_id)
QUALIFY repeats

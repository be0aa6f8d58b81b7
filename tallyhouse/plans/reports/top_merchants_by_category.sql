WITH merchants AS (
    SELECT date_trunc('month', transaction_time)::DATE AS month_start,
           coalesce(category, 'UNCATEGORIZED') AS category, currency, merchant_id,
           sum(amount)::DECIMAL(29, 4) AS total_amount, count(*) AS num_transactions,
           count(DISTINCT user_id) AS customers
    FROM stored_transactions
    WHERE status = 'COMPLETED' AND merchant_id IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, category, currency,
       (row_number() OVER (market ORDER BY total_amount DESC, merchant_id))::INT AS merchant_rank,
       merchant_id, total_amount, num_transactions, customers,
       total_amount::DOUBLE / nullif(sum(total_amount) OVER market, 0) AS amount_share
FROM merchants
WINDOW market AS (PARTITION BY month_start, category, currency)
QUALIFY merchant_rank <= 10

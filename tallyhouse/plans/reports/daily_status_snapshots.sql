WITH versions AS ${complete_feed},
states AS (
    SELECT * FROM (SELECT DISTINCT received_at::DATE AS close_date FROM versions)
    JOIN versions ON received_at::DATE <= close_date
    QUALIFY row_number() OVER (PARTITION BY close_date, transaction_id ORDER BY arrival_seq DESC) = 1
)
SELECT close_date, status, currency, count(*) AS num_transactions, sum(amount)::DECIMAL(29, 4) AS total_amount
FROM states
GROUP BY ALL

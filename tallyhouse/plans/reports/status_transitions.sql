WITH entries AS (
    SELECT * FROM transaction_feed
    WHERE transaction_id IS NOT NULL AND status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY transaction_id ORDER BY arrival_seq)
),
moves AS (
    SELECT transaction_id, lag(status) OVER history AS from_status, status AS to_status,
           (epoch_us(received_at) - epoch_us(lag(received_at) OVER history)) / 1e6 AS seconds
    FROM entries
    WINDOW history AS (PARTITION BY transaction_id ORDER BY arrival_seq)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT transaction_id) AS transactions,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds, max(seconds) AS max_seconds
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL

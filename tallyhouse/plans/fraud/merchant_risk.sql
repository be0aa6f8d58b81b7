WITH merchants AS (
    SELECT merchant_id, count(*) AS n, count(*) FILTER (status = 'REVERSED') AS reversed,
           count(*) FILTER (is_fraud) AS confirmed_fraud, count(*) FILTER (status = 'REVERSED' OR is_fraud) AS troubled,
           troubled / n AS p
    FROM stored_transactions LEFT JOIN fraud_reviews USING (transaction_id)
    WHERE merchant_id <> ''
    GROUP BY ALL
)
SELECT merchant_id, n AS num_transactions, reversed, confirmed_fraud, troubled, p AS trouble_rate,
       (p + 2 / n - 2 * sqrt(p * (1 - p) / n + 1 / n / n)) / (1 + 4 / n) AS risk
FROM merchants

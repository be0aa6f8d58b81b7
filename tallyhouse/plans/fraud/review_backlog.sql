SELECT date_trunc('week', transaction_time)::DATE AS week_start,
       if(amount > 10000, 'large', 'large_international') AS flag_reason,
       count(*) AS flagged, count(*) FILTER (is_fraud) AS confirmed, count(*) FILTER (NOT is_fraud) AS cleared,
       count(r.transaction_id) - count(is_fraud) AS in_review, count(*) - count(r.transaction_id) AS waiting,
       min(transaction_time) FILTER (is_fraud IS NULL) AS oldest_open,
       avg(epoch_us(reviewed_at) - epoch_us(transaction_time)) FILTER (is_fraud IS NOT NULL) / 3600e6
           AS avg_hours_to_verdict
FROM stored_transactions t LEFT JOIN fraud_reviews r ON t.transaction_id = r.transaction_id
WHERE amount > 10000 OR (transaction_type = 'INTERNATIONAL' AND amount > 5000)
GROUP BY ALL

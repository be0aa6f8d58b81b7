SELECT transaction_id, user_id, transaction_type, amount, currency, status, transaction_time,
       merchant_id, category, latitude, longitude, device_id, ip_address,
       arrival_seq, count(DISTINCT arrival_seq) OVER (PARTITION BY transaction_id) AS versions
FROM transaction_feed
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq DESC) = 1

SELECT transaction_id, user_id, transaction_type, amount, currency, transaction_time,
       lag(transaction_time) OVER history AS dormant_since,
       nullif(device_id, '') = lag(nullif(device_id, '')) OVER history AS same_device
FROM stored_transactions
WINDOW history AS (PARTITION BY user_id ORDER BY transaction_time, transaction_id)
QUALIFY transaction_time >= dormant_since + INTERVAL 30 DAY

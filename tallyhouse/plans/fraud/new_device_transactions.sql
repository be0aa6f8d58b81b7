SELECT transaction_id, user_id, device_id, transaction_time, amount,
       count(DISTINCT device_id) OVER history - 1 AS known_devices,
       lag(device_id) OVER history AS previous_device_id
FROM stored_transactions
WHERE device_id <> ''
WINDOW history AS (PARTITION BY user_id ORDER BY transaction_time, transaction_id)
QUALIFY known_devices > 0
    AND row_number() OVER (PARTITION BY user_id, device_id ORDER BY transaction_time, transaction_id) = 1

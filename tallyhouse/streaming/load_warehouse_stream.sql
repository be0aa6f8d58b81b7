SELECT transaction_id, user_id, transaction_type, amount, currency, status, transaction_time,
       merchant_id, category, latitude, longitude, device_id, ip_address, is_flagged,
       (isodow(transaction_time) - 1)::INT AS day_of_week, week(transaction_time)::INT AS week_of_year
FROM ${winning_messages}

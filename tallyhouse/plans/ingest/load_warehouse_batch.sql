WITH loaded AS ${winning_messages}
SELECT transaction_id, user_id, transaction_type, amount, currency, status, transaction_time,
       merchant_id, category, latitude, longitude, device_id, ip_address,
       is_flagged, TIMESTAMP '2025-03-15 00:00:00' AS etl_updated_at
FROM loaded
UNION ALL BY NAME
SELECT *, (amount > 10000 OR (transaction_type = 'INTERNATIONAL' AND amount > 5000)) AS is_flagged
FROM stored_transactions ANTI JOIN loaded USING (transaction_id)

SELECT DISTINCT transaction_id, user_id, transaction_type, amount, currency, transaction_time,
       country, account_status
FROM ${complete_feed} LEFT JOIN stored_users USING (user_id)
WHERE amount > 10000 OR (transaction_type = 'INTERNATIONAL' AND amount > 5000)

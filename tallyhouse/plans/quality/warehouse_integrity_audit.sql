SELECT 'fact_without_time' AS finding, transaction_id AS subject, user_id, transaction_time AS event_time
FROM stored_transactions WHERE transaction_time NOT IN (SELECT event_time FROM stored_times)
UNION ALL
SELECT 'fact_without_user', transaction_id, user_id, transaction_time
FROM stored_transactions WHERE user_id NOT IN (SELECT user_id FROM stored_users)
UNION ALL
SELECT 'fact_before_registration', transaction_id, user_id, transaction_time
FROM stored_transactions JOIN stored_users USING (user_id) WHERE transaction_time < registration_date
UNION ALL
SELECT 'unused_time', time_id::VARCHAR, NULL, event_time
FROM stored_times WHERE event_time NOT IN (SELECT transaction_time FROM stored_transactions)
UNION ALL
SELECT 'user_without_facts', user_id::VARCHAR, user_id, NULL
FROM stored_users WHERE user_id NOT IN (SELECT user_id FROM stored_transactions)

WITH everything AS (
    SELECT *, coalesce(user_id IN (SELECT user_id FROM stored_users WHERE account_status = 'CLOSED'), false) AS erased
    FROM (SELECT 'users' AS table_name, user_id::VARCHAR AS row_key, * FROM stored_users
          UNION ALL BY NAME
          SELECT 'facts' AS table_name, transaction_id AS row_key, * FROM stored_transactions
          UNION ALL BY NAME
          SELECT DISTINCT 'activities' AS table_name, activity_id AS row_key, * FROM user_activities)
)
SELECT table_name, row_key, user_id, erased, amount,
       username, email, latitude, longitude, device_id, ip_address, session_id
FROM everything WHERE NOT erased
UNION ALL BY NAME
SELECT table_name, row_key, user_id, erased, amount FROM everything WHERE erased

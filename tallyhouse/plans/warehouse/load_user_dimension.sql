WITH profiles AS (
    SELECT * FROM (SELECT * FROM stored_users UNION ALL BY NAME SELECT * FROM ${usable_changes})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST) = 1
),
logins AS (
    SELECT user_id, max(activity_time) AS login FROM user_activities
    WHERE activity_type = 'LOGIN' AND success GROUP BY ALL
),
refreshed AS (
    SELECT user_id, username, email, country, account_status, registration_date,
           greatest(last_login, login) AS last_login, user_type
    FROM profiles LEFT JOIN logins USING (user_id)
),
changed AS (
    SELECT * FROM refreshed
    EXCEPT
    SELECT user_id, username, email, country, account_status, registration_date, last_login, user_type
    FROM stored_users
)
SELECT *, TIMESTAMP '2025-03-15 00:00:00' AS etl_updated_at FROM changed
UNION ALL BY NAME
SELECT * FROM stored_users ANTI JOIN changed USING (user_id)

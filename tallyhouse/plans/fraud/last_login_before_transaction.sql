WITH logins AS (
    SELECT * FROM user_activities
    WHERE activity_type = 'LOGIN' AND success AND user_id IS NOT NULL AND activity_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, activity_time ORDER BY activity_id DESC) = 1
)
SELECT transaction_id, t.user_id, activity_id AS login_id, activity_time AS login_time, platform,
       t.device_id = logins.device_id AS same_device
FROM stored_transactions t
ASOF LEFT JOIN logins ON t.user_id = logins.user_id AND transaction_time >= activity_time

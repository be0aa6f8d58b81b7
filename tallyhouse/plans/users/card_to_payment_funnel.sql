WITH steps AS (SELECT * FROM user_activities WHERE success AND user_id IS NOT NULL AND activity_time IS NOT NULL),
logins AS (
    SELECT user_id, platform, activity_time AS login_time, activity_time + INTERVAL 30 DAYS AS deadline
    FROM steps WHERE activity_type = 'LOGIN'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY activity_time, activity_id) = 1
),
cards AS (
    SELECT *, (SELECT min(activity_time) FROM steps
               WHERE steps.user_id = logins.user_id AND activity_type = 'ADD_CARD'
                 AND activity_time > login_time AND activity_time <= deadline) AS card_time
    FROM logins
),
payments AS (
    SELECT *, (SELECT min(transaction_time) FROM stored_transactions t
               WHERE t.user_id = cards.user_id AND transaction_type = 'PAYMENT' AND status = 'COMPLETED'
                 AND transaction_time > card_time AND transaction_time <= deadline) AS payment_time
    FROM cards
)
SELECT date_trunc('week', login_time)::DATE AS week_start, coalesce(platform, 'UNKNOWN') AS platform,
       count(*) AS logged_in, count(card_time) AS added_card, count(payment_time) AS paid
FROM payments
GROUP BY ALL

WITH failures AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTES, activity_time) AS slot FROM user_activities
    WHERE activity_type = 'LOGIN' AND NOT success AND ip_address IS NOT NULL AND activity_time IS NOT NULL
)
SELECT ip_address, window_start, count(*) AS failures, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([slot, slot - INTERVAL 5 MINUTES]) AS window_start FROM failures)
GROUP BY ALL
HAVING count(*) >= 5

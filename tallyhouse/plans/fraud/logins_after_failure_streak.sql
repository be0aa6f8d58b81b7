WITH logins AS (
    SELECT *, count(*) FILTER (success) OVER (
                  PARTITION BY user_id ORDER BY activity_time DESC, activity_id DESC) AS streak
    FROM (SELECT DISTINCT * FROM user_activities)
    WHERE activity_type = 'LOGIN' AND user_id IS NOT NULL AND activity_time IS NOT NULL AND success IS NOT NULL
)
SELECT max(activity_id) FILTER (success) AS activity_id, user_id, max(activity_time) AS activity_time,
       count(*) - 1 AS failures, min(activity_time) AS first_failure,
       count(DISTINCT ip_address) FILTER (NOT success) AS failure_addresses
FROM logins
WHERE streak > 0
GROUP BY user_id, streak
HAVING failures >= 3

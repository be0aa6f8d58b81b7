WITH steps AS (
    SELECT *, activity_time > lag(activity_time) OVER (PARTITION BY user_id ORDER BY activity_time)
                              + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT * FROM user_activities)
    WHERE user_id IS NOT NULL AND activity_time IS NOT NULL
)
SELECT user_id, min(activity_time) AS session_start, max(activity_time) AS session_end,
       count(*) AS activities, count(*) FILTER (NOT success) AS failed
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY activity_time) AS pauses
      FROM steps)
GROUP BY user_id, pauses

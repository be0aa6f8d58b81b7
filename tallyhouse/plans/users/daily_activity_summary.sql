SELECT activity_time::DATE AS event_date, coalesce(platform, 'UNKNOWN') AS platform,
       coalesce(activity_type, 'UNKNOWN') AS activity_type, count(*) AS activities,
       count(DISTINCT user_id) AS users, count(*) FILTER (success) AS succeeded,
       count(*) FILTER (NOT success) AS failed, avg(success::INT) AS success_rate
FROM (SELECT DISTINCT * FROM user_activities)
WHERE activity_time IS NOT NULL
GROUP BY ALL

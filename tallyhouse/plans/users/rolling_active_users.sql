WITH visits AS (
    SELECT *, min(date) OVER (PARTITION BY user_id) AS first_date
    FROM (SELECT user_id, activity_time::DATE AS date FROM user_activities
          UNION
          SELECT user_id, transaction_time::DATE FROM stored_transactions)
    WHERE user_id IS NOT NULL AND date IS NOT NULL
)
SELECT event_date, count(*) FILTER (date = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (date > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d, count(*) FILTER (first_date = event_date) AS new_users
FROM (SELECT DISTINCT date AS event_date FROM visits) JOIN visits ON date BETWEEN event_date - 29 AND event_date
GROUP BY ALL

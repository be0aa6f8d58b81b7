WITH events(topic, event_time, received_at) AS (
    SELECT 'transactions', transaction_time, received_at FROM (SELECT DISTINCT * FROM transaction_feed)
    UNION ALL
    SELECT 'activities', activity_time, received_at FROM (SELECT DISTINCT * FROM user_activities)
)
SELECT topic, received_at::DATE AS received_date, count(*) AS events,
       count(*) FILTER (delay < 0) AS from_future, count(*) FILTER (delay > 3600) AS over_hour,
       count(*) FILTER (delay > 86400) AS over_day,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_seconds, max(delay) AS max_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay FROM events)
WHERE event_time IS NOT NULL
GROUP BY ALL

WITH deliveries AS (
    SELECT 'transactions' AS topic, arrival_seq, count(*) AS times FROM transaction_messages GROUP BY ALL
    UNION ALL
    SELECT 'activities', arrival_seq, count(*) FROM activity_messages GROUP BY ALL
)
SELECT topic, date_trunc('hour', received_at) AS hour_start, count(*) AS messages, sum(times - 1)::BIGINT AS copies,
       count(*) FILTER (NOT readable) AS unreadable, count(*) FILTER (NOT valid) AS rejected,
       rejected / messages AS rejection_rate
FROM ${message_records} JOIN deliveries USING (topic, arrival_seq)
GROUP BY ALL

SELECT level, date_trunc(level, transaction_time)::DATE AS period_start, currency, count(*) AS num_transactions,
       sum(amount)::DECIMAL(29, 4) AS total_amount, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS level FROM stored_transactions)
WHERE status = 'COMPLETED'
GROUP BY ALL

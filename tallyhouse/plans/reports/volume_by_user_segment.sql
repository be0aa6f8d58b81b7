SELECT date_trunc('month', transaction_time)::DATE AS month_start,
       coalesce(nullif(upper(trim(country, ' ')), ''), 'UNKNOWN') AS country,
       coalesce(nullif(upper(trim(user_type, ' ')), ''), 'UNKNOWN') AS user_type,
       currency, count(*) AS num_transactions, count(DISTINCT user_id) AS users,
       sum(amount)::DECIMAL(29, 4) AS total_amount
FROM stored_transactions LEFT JOIN stored_users USING (user_id)
WHERE status = 'COMPLETED'
GROUP BY ALL

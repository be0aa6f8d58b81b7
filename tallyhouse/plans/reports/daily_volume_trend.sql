WITH completed AS (
    SELECT currency, transaction_time::DATE AS event_date, amount FROM stored_transactions
    WHERE status = 'COMPLETED'
),
calendar AS (
    SELECT currency, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM completed GROUP BY currency
),
days AS (
    SELECT currency, event_date, count(amount) AS num_transactions,
           coalesce(sum(amount), 0)::DECIMAL(29, 4) AS total_amount
    FROM calendar LEFT JOIN completed USING (currency, event_date) GROUP BY ALL
)
SELECT *, (sum(total_amount) OVER (series ROWS 6 PRECEDING))::DECIMAL(29, 4) AS amount_7d,
       total_amount::DOUBLE / nullif(lag(total_amount::DOUBLE, 7) OVER series, 0) AS week_ratio
FROM days
WINDOW series AS (PARTITION BY currency ORDER BY event_date)

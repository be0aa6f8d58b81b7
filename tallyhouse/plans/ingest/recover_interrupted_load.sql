WITH facts AS ${load_warehouse_batch},
times AS (
    SELECT event_time FROM stored_times UNION SELECT transaction_time FROM ${decoded_transactions} WHERE valid
)
SELECT coalesce(transaction_time, event_time)::DATE AS event_date,
       count(transaction_id) AS fact_rows,
       count(DISTINCT event_time) AS time_rows,
       coalesce(sum(amount), 0)::DECIMAL(29, 4) AS total_amount,
       count(*) FILTER (transaction_id IS NULL) AS unused_time_rows,
       count(*) FILTER (event_time IS NULL) AS facts_without_time
FROM facts FULL JOIN times ON transaction_time = event_time
GROUP BY ALL

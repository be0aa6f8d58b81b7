WITH events AS (
    SELECT received_at::DATE AS received_date, COLUMNS(* EXCLUDE (arrival_seq, received_at))::VARCHAR
    FROM (SELECT DISTINCT * FROM transaction_feed)
),
counts AS (
    SELECT received_date, field, value, count(*) AS occurrences
    FROM events UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE received_date)))
    GROUP BY ALL
)
SELECT received_date, field, sum(occurrences)::BIGINT AS events,
       sum(if(value IS NULL, occurrences, 0))::BIGINT AS null_values, count(value) AS distinct_values,
       max(if(value IS NULL, 0, occurrences)) AS top_value_rows,
       max(length(value)::INT) FILTER (
           field NOT IN ('user_id', 'amount', 'transaction_time', 'latitude', 'longitude')) AS max_length
FROM counts
GROUP BY ALL

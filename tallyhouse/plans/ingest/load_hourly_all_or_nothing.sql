WITH messages AS (SELECT *, date_trunc('hour', received_at) AS run_start FROM ${decoded_transactions}),
runs AS (
    SELECT run_start, count(*) AS extracted, count(*) FILTER (NOT valid) AS invalid, bool_and(valid) AS succeeded
    FROM messages GROUP BY ALL
),
first_loads AS (
    SELECT min(run_start) AS loaded_in FROM messages JOIN runs USING (run_start)
    WHERE succeeded GROUP BY transaction_id
)
SELECT *, if(succeeded, extracted, 0) AS loaded,
       (SELECT count(*) FROM first_loads WHERE loaded_in = run_start) AS inserted,
       (SELECT count(*) FROM first_loads WHERE loaded_in <= run_start) AS fact_rows
FROM runs

WITH numbered AS (
    SELECT transaction_id, valid, transaction_time,
           (row_number() OVER (ORDER BY arrival_seq) - 1) // greatest(1000, (count(*) OVER () + 3) // 4) + 1 AS batch_no
    FROM ${decoded_transactions}
),
batches AS (
    SELECT transaction_id, min(batch_no) AS first_batch, max(batch_no) AS last_batch
    FROM numbered WHERE valid GROUP BY ALL
),
times AS (SELECT event_time FROM stored_times UNION SELECT transaction_time FROM numbered WHERE valid)
SELECT *, (transaction_time IN (SELECT event_time FROM times))::BIGINT AS time_rows
FROM ${load_warehouse_batch} LEFT JOIN batches USING (transaction_id)

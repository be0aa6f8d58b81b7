-- The time rows after a load of the messages and then one of the feed, without the keys, which are free.
WITH sent AS (SELECT *, 1 AS load_no FROM ${decoded_transactions} WHERE valid),
fed AS (SELECT *, 2 AS load_no FROM ${storable_versions} WHERE arrival_seq IS NOT NULL),
loaded AS (SELECT * FROM sent UNION ALL BY NAME SELECT * FROM fed),
facts AS (
    SELECT * FROM (SELECT * FROM loaded UNION ALL BY NAME SELECT *, 0 AS load_no FROM stored_transactions)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_no DESC, arrival_seq DESC) = 1
),
times AS (
    SELECT event_time, max(time_id) AS stored_time_id, ['stored', 'messages', 'feed'][min(load_no) + 1] AS added_by
    FROM (SELECT event_time, time_id, 0 AS load_no FROM stored_times
          UNION ALL
          SELECT transaction_time, NULL, load_no FROM loaded)
    GROUP BY event_time
)
SELECT times.*, count(transaction_id) AS num_transactions,
       coalesce(sum(amount) FILTER (status = 'COMPLETED'), 0)::DECIMAL(29, 4) AS completed_amount
FROM times LEFT JOIN facts ON event_time = transaction_time
GROUP BY ALL

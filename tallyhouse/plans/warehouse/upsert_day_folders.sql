WITH moves AS (
    SELECT old.transaction_time::DATE AS old_date,
           coalesce(new.transaction_time, old.transaction_time)::DATE AS new_date,
           coalesce(new.amount, old.amount) AS amount, new.arrival_seq IS NOT NULL AS upserted
    FROM stored_transactions old FULL JOIN ${current_versions} new USING (transaction_id)
)
SELECT event_date,
       count(*) FILTER (old_date = event_date) AS rows_before,
       count(*) FILTER (new_date = event_date) AS rows_after,
       sum(if(new_date = event_date, amount, 0))::DECIMAL(29, 4) AS amount_after,
       count(*) FILTER (new_date <> event_date) AS moved_out,
       bool_or(upserted) AS touched
FROM (SELECT *, unnest(list_distinct([old_date, new_date])) AS event_date FROM moves)
GROUP BY ALL

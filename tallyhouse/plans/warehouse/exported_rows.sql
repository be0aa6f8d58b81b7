-- The database after a full export and one of the next loads' changes, without the time keys, which are free.
WITH old_facts AS (
    SELECT *, amount > 10000 OR (transaction_type = 'INTERNATIONAL' AND amount > 5000) AS is_flagged, 1 AS export_no
    FROM stored_transactions
),
facts AS (
    SELECT * EXCLUDE (export_no), min(export_no) AS export_no
    FROM (SELECT *, 2 AS export_no FROM ${load_warehouse_batch} UNION ALL BY NAME SELECT * FROM old_facts)
    GROUP BY ALL HAVING max(export_no) = 2
),
profiles AS (
    SELECT * EXCLUDE (export_no), min(export_no) AS export_no
    FROM (SELECT *, 2 AS export_no FROM ${load_user_dimension}
          UNION ALL BY NAME
          SELECT *, 1 AS export_no FROM stored_users)
    WHERE (length(username) > 255 OR length(email) > 255 OR length(country) > 100
           OR length(account_status) > 50 OR length(user_type) > 50) IS NOT TRUE
    GROUP BY ALL
),
times AS (
    SELECT event_time, min(export_no) AS export_no
    FROM (SELECT event_time, 1 AS export_no FROM stored_times
          UNION ALL
          SELECT transaction_time, 2 FROM ${decoded_transactions} WHERE valid)
    GROUP BY ALL
)
SELECT table_name, row_key, event_time, export_no, user_id, amount, status, category, is_flagged, week_of_year,
       email, account_status, etl_updated_at
FROM (
    SELECT 'fact_transactions' AS table_name, transaction_id AS row_key, transaction_time AS event_time, * FROM facts
    UNION ALL BY NAME
    SELECT 'dim_time' AS table_name, strftime(event_time, '%Y-%m-%d %H:%M:%S.%f') AS row_key,
           week(event_time)::INTEGER AS week_of_year, *
    FROM times
    UNION ALL BY NAME
    SELECT 'dim_users' AS table_name, user_id::VARCHAR AS row_key, last_login AS event_time, * FROM profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY export_no DESC) = 1
)

WITH openings AS (
    SELECT user_id, country, account_status, user_type, changed_at AS valid_from
    FROM (SELECT * FROM stored_users UNION ALL BY NAME SELECT * FROM ${usable_changes})
    QUALIFY [country, account_status, user_type] IS DISTINCT FROM
            lag([country, account_status, user_type]) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
)
SELECT user_id, (row_number() OVER history)::INT AS version_no, country, account_status, user_type, valid_from,
       lead(valid_from) OVER history AS valid_to, lead(valid_from) OVER history IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)

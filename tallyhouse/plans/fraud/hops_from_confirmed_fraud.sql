WITH RECURSIVE uses AS (SELECT DISTINCT user_id, device_id FROM stored_transactions WHERE device_id <> ''),
reached(user_id, hops, source_user_id) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM ${confirmed_fraud_users}
    UNION ALL
    SELECT other.user_id, hops + 1, min(source_user_id)
    FROM reached JOIN uses USING (user_id) JOIN uses other USING (device_id)
    WHERE other.user_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY ALL
)
SELECT * FROM (SELECT DISTINCT user_id FROM stored_transactions) LEFT JOIN reached USING (user_id)

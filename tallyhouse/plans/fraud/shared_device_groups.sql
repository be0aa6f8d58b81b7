WITH RECURSIVE uses AS (
    SELECT user_id, nullif(device_id, '') AS device_id FROM stored_transactions
    UNION
    SELECT user_id, nullif(device_id, '') FROM user_activities WHERE user_id IS NOT NULL
),
neighbours AS (SELECT DISTINCT a.user_id, b.user_id AS neighbour FROM uses a JOIN uses b USING (device_id)),
reach(user_id, origin) AS (
    SELECT DISTINCT user_id, user_id FROM uses
    UNION
    SELECT neighbour, origin FROM reach JOIN neighbours USING (user_id) WHERE origin < neighbour
),
members AS (SELECT user_id, min(origin) AS group_id FROM reach GROUP BY ALL)
SELECT user_id, group_id, group_users, group_devices
FROM members JOIN (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT device_id) AS group_devices
    FROM members JOIN uses USING (user_id) GROUP BY ALL
) USING (group_id)

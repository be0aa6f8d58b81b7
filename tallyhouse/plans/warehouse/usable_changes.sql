-- The last-arrived profile change of each user and moment.
SELECT * FROM user_changes
WHERE user_id IS NOT NULL AND changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY arrival_seq DESC) = 1

SELECT *, coalesce(status = 'COMPLETED' AND account_status IN ('SUSPENDED', 'CLOSED'), false) AS breach
FROM (
    SELECT transaction_id, t.user_id, transaction_time, status,
           if(c.user_id IS NULL, u.account_status, c.account_status) AS account_status,
           CASE WHEN c.user_id IS NOT NULL THEN 'change' WHEN u.user_id IS NOT NULL THEN 'stored' ELSE 'none'
           END AS origin
    FROM ${current_versions} t
    ASOF LEFT JOIN ${usable_changes} c ON t.user_id = c.user_id AND transaction_time >= changed_at
    LEFT JOIN stored_users u ON t.user_id = u.user_id
)

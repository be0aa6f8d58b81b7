SELECT transaction_id, min(received_at) FILTER (status = 'PENDING') AS pending_since,
       pending_since + INTERVAL 24 HOURS AS deadline, min(received_at) FILTER (status <> 'PENDING') AS settled_at
FROM transaction_feed
WHERE transaction_id IS NOT NULL AND status IS NOT NULL
GROUP BY transaction_id
QUALIFY coalesce(settled_at, max(max(received_at)) OVER ()) > deadline

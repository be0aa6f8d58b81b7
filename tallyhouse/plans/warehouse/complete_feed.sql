-- The distinct feed rows that have every required field.
SELECT DISTINCT * FROM transaction_feed
WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND transaction_type IS NOT NULL
  AND amount IS NOT NULL AND currency IS NOT NULL AND status IS NOT NULL AND transaction_time IS NOT NULL

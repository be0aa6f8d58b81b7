SELECT transaction_id,
       CASE WHEN old_status IS NULL THEN 'inserted' WHEN differing = '' THEN 'unchanged' ELSE 'updated'
       END AS outcome,
       if(outcome = 'updated', differing, NULL) AS changed_fields, old_status, new_status, old_amount, new_amount
FROM (
    SELECT transaction_id, old.status AS old_status, new.status AS new_status,
           old.amount AS old_amount, new.amount AS new_amount,
           concat_ws(',',
               if(old.user_id IS DISTINCT FROM new.user_id, 'user_id', NULL),
               if(old.transaction_type IS DISTINCT FROM new.transaction_type, 'transaction_type', NULL),
               if(old.amount IS DISTINCT FROM new.amount, 'amount', NULL),
               if(old.currency IS DISTINCT FROM new.currency, 'currency', NULL),
               if(old.status IS DISTINCT FROM new.status, 'status', NULL),
               if(old.transaction_time IS DISTINCT FROM new.transaction_time, 'transaction_time', NULL),
               if(old.merchant_id IS DISTINCT FROM new.merchant_id, 'merchant_id', NULL),
               if(old.category IS DISTINCT FROM new.category, 'category', NULL),
               if(old.latitude IS DISTINCT FROM new.latitude, 'latitude', NULL),
               if(old.longitude IS DISTINCT FROM new.longitude, 'longitude', NULL),
               if(old.device_id IS DISTINCT FROM new.device_id, 'device_id', NULL),
               if(old.ip_address IS DISTINCT FROM new.ip_address, 'ip_address', NULL)) AS differing
    FROM ${current_versions} new LEFT JOIN stored_transactions old USING (transaction_id)
)

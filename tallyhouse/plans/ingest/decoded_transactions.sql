-- Transaction messages in warehouse types, flagged by their unrounded amount.
SELECT arrival_seq, received_at, readable, valid,
       sent['transaction_id'] AS transaction_id,
       sent['user_id']::BIGINT AS user_id,
       sent['transaction_type'] AS transaction_type,
       sent['amount']::DECIMAL(19, 4) AS amount,
       sent['currency'] AS currency,
       sent['status'] AS status,
       sent['transaction_time']::TIMESTAMP AS transaction_time,
       sent['merchant_id'] AS merchant_id,
       sent['category'] AS category,
       sent['latitude']::DECIMAL(9, 6) AS latitude,
       sent['longitude']::DECIMAL(9, 6) AS longitude,
       sent['device_id'] AS device_id,
       sent['ip_address'] AS ip_address,
       sent['amount']::DECIMAL(38, 18) > if(transaction_type = 'INTERNATIONAL', 5000, 10000) AS is_flagged
FROM ${message_records}
WHERE topic = 'transactions'

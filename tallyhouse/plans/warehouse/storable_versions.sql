-- Stored facts (without arrival_seq) and complete feed rows whose text is within the limits.
SELECT * FROM (SELECT * FROM ${complete_feed} UNION ALL BY NAME SELECT * FROM stored_transactions)
WHERE (length(transaction_id) > 255 OR length(transaction_type) > 50 OR length(currency) > 3
       OR length(status) > 20 OR length(merchant_id) > 255 OR length(category) > 100
       OR length(device_id) > 255 OR length(ip_address) > 45) IS NOT TRUE

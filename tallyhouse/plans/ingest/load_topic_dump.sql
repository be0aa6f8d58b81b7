SELECT * EXCLUDE (arrival_seq, received_at, readable, valid)
FROM (SELECT *, row_number() OVER (ORDER BY arrival_seq) AS line_no FROM ${decoded_transactions})
WHERE valid
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1

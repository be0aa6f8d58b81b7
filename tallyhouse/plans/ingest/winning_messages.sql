-- The last-arrived valid message of each transaction.
SELECT * FROM ${decoded_transactions}
WHERE valid
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq DESC) = 1

-- The last-arrived complete feed row of each transaction.
SELECT * FROM ${complete_feed}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq DESC) = 1

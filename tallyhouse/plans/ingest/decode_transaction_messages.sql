SELECT * EXCLUDE (received_at, is_flagged) FROM ${decoded_transactions}

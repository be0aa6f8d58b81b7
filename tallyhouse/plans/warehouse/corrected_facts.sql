-- The stored facts once the feed is upserted into them.
WITH incoming AS ${current_versions}
SELECT * FROM incoming
UNION ALL BY NAME
SELECT * FROM stored_transactions ANTI JOIN incoming USING (transaction_id)

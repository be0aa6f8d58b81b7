-- The users who have a transaction judged to be fraud.
SELECT DISTINCT user_id FROM stored_transactions JOIN fraud_reviews USING (transaction_id) WHERE is_fraud

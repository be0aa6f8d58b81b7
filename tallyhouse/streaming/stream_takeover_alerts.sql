SELECT DISTINCT transaction_id, activity_id, user_id, activity_type, activity_time
FROM ${complete_feed} JOIN user_activities USING (user_id)
WHERE activity_type IN ('CHANGE_PASSWORD', 'ADD_CARD') AND success
  AND transaction_type IN ('WITHDRAWAL', 'TRANSFER', 'INTERNATIONAL')
  AND transaction_time BETWEEN activity_time AND activity_time + INTERVAL 1 HOUR

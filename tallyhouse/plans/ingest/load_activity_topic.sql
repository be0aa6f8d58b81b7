SELECT sent['activity_id'] AS activity_id, sent['user_id']::BIGINT AS user_id,
       sent['activity_type'] AS activity_type, sent['platform'] AS platform,
       sent['activity_time']::TIMESTAMP AS activity_time, sent['device_id'] AS device_id,
       sent['ip_address'] AS ip_address, sent['session_id'] AS session_id, sent['success']::BOOLEAN AS success
FROM ${message_records}
WHERE topic = 'activities' AND valid
QUALIFY row_number() OVER (PARTITION BY sent['activity_id'] ORDER BY arrival_seq DESC) = 1

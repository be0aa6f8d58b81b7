WITH members AS (
    SELECT topic, arrival_seq, received_at, member.key AS json_key, arg_max(member.type, member.id) AS sent_type
    FROM ${message_objects}, json_each(object) member
    GROUP BY ALL
)
SELECT topic, json_key,
       CASE WHEN sent_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN sent_type = 'VARCHAR' THEN 'string' ELSE lower(sent_type) END AS json_kind,
       [topic, json_key] IN (SELECT DISTINCT [topic, field] FROM ${message_fields}) AS known,
       count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members
GROUP BY 1, 2, 3, 4

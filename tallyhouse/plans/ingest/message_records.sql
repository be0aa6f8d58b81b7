-- The distinct messages of both topics, each with a map from field to the value that fits it.
SELECT topic, arrival_seq, received_at, readable, count(violation) = 0 AS valid,
       map(list(field), list(value)) AS sent
FROM ${message_fields}
GROUP BY ALL

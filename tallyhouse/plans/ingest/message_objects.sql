-- The distinct messages of both topics, each with its payload if that is a JSON object.
SELECT DISTINCT topic, arrival_seq, received_at,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]') THEN payload END AS object
FROM (SELECT 'transactions' AS topic, * FROM transaction_messages
      UNION ALL BY NAME
      SELECT 'activities' AS topic, * FROM activity_messages)

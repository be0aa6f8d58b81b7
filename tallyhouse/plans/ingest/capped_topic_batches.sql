SELECT batch_no, min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq, count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT *, (row_number() OVER (ORDER BY arrival_seq) + 999) // 1000 AS batch_no
      FROM (SELECT DISTINCT * FROM transaction_messages))
GROUP BY ALL

SELECT DISTINCT arrival_seq, if(readable, field, 'payload') AS field,
       if(readable, violation, 'unreadable') AS violation
FROM ${message_fields}
WHERE topic = 'transactions' AND violation IS NOT NULL

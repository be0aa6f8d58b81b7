-- One row per distinct message of either topic and field of its record: the value if it fits, or the violation.
WITH rules(topic, field, kind, required, size) AS (
    VALUES ('transactions', 'transaction_id', 'text', true, 255),
           ('transactions', 'user_id', 'integer', true, NULL),
           ('transactions', 'transaction_type', 'text', true, 50),
           ('transactions', 'amount', 'amount', true, NULL),
           ('transactions', 'currency', 'text', true, 3),
           ('transactions', 'status', 'text', true, 20),
           ('transactions', 'transaction_time', 'time', true, NULL),
           ('transactions', 'merchant_id', 'text', false, 255),
           ('transactions', 'category', 'text', false, 100),
           ('transactions', 'latitude', 'degrees', false, NULL),
           ('transactions', 'longitude', 'degrees', false, NULL),
           ('transactions', 'device_id', 'text', false, 255),
           ('transactions', 'ip_address', 'text', false, 45),
           ('activities', 'activity_id', 'text', true, 255),
           ('activities', 'user_id', 'integer', true, NULL),
           ('activities', 'activity_type', 'text', true, 50),
           ('activities', 'platform', 'text', false, 50),
           ('activities', 'activity_time', 'time', true, NULL),
           ('activities', 'device_id', 'text', false, 255),
           ('activities', 'ip_address', 'text', false, 45),
           ('activities', 'session_id', 'text', false, 255),
           ('activities', 'success', 'boolean', false, NULL)
),
sent AS (
    SELECT *, object IS NOT NULL AS readable,
           coalesce(json_type(object, '$.' || field), 'NULL') AS sent_type,
           json_extract_string(object, '$.' || field) AS text
    FROM ${message_objects} JOIN rules USING (topic)
),
checked AS (
    SELECT *, CASE
        WHEN sent_type = 'NULL' THEN if(required, 'missing', NULL)
        WHEN kind IN ('text', 'time') AND sent_type <> 'VARCHAR'
          OR kind = 'boolean' AND sent_type <> 'BOOLEAN'
          OR kind = 'integer' AND sent_type NOT IN ('BIGINT', 'UBIGINT')
          OR kind IN ('amount', 'degrees') AND sent_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'wrong_type'
        WHEN length(text) > size THEN 'too_long'
        WHEN kind = 'integer' AND try_cast(text AS BIGINT) IS NULL
          OR kind = 'amount' AND try_cast(text AS DECIMAL(19, 4)) IS NULL
          OR kind = 'degrees' AND try_cast(text AS DECIMAL(9, 6)) IS NULL THEN 'out_of_range'
        WHEN kind = 'time' AND (
            NOT regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            OR try_cast(left(text, 19) AS TIMESTAMP) IS NULL) THEN 'bad_time'
        END AS violation
    FROM sent
)
SELECT topic, arrival_seq, received_at, readable, field, violation,
       CASE WHEN violation IS NULL THEN if(kind = 'time', regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', ''), text)
       END AS value
FROM checked

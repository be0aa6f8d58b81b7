WITH originals AS ${decoded_transactions},
tries AS (
    WITH transaction_messages AS (SELECT repair_seq AS arrival_seq, received_at, payload FROM repaired_messages)
    SELECT * RENAME (arrival_seq AS repair_seq) FROM ${decoded_transactions} WHERE valid
),
repairs AS (
    SELECT * FROM tries JOIN (SELECT DISTINCT repair_seq, arrival_seq FROM repaired_messages) USING (repair_seq)
    WHERE arrival_seq IN (SELECT arrival_seq FROM originals WHERE NOT valid)
    QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY repair_seq DESC) = 1
),
taken AS (SELECT * FROM originals WHERE valid UNION ALL BY NAME SELECT * FROM repairs),
facts AS (SELECT * FROM taken QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq DESC) = 1)
SELECT o.arrival_seq,
       CASE WHEN o.valid THEN 'loaded' WHEN t.valid THEN 'replayed' ELSE 'quarantined' END AS outcome,
       t.repair_seq, o.arrival_seq IS NOT DISTINCT FROM f.arrival_seq AS is_current,
       f.* EXCLUDE (arrival_seq, repair_seq, received_at, readable, valid)
FROM originals o
LEFT JOIN taken t ON o.arrival_seq = t.arrival_seq
LEFT JOIN facts f ON t.transaction_id = f.transaction_id

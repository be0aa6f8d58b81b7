WITH reported AS (
    SELECT transaction_time::DATE AS event_date, currency, count(*) AS transactions, sum(amount) AS amount
    FROM stored_transactions WHERE status = 'COMPLETED' GROUP BY ALL
),
restated AS (
    SELECT transaction_time::DATE AS event_date, currency, count(*) AS transactions, sum(amount) AS amount
    FROM ${corrected_facts} WHERE status = 'COMPLETED' GROUP BY ALL
)
SELECT event_date, currency,
       coalesce(reported.transactions, 0) AS reported_transactions,
       coalesce(restated.transactions, 0) AS restated_transactions,
       coalesce(reported.amount, 0)::DECIMAL(29, 4) AS reported_amount,
       coalesce(restated.amount, 0)::DECIMAL(29, 4) AS restated_amount
FROM reported FULL JOIN restated USING (event_date, currency)
WHERE event_date <= (SELECT max(transaction_time)::DATE FROM stored_transactions)
  AND (reported_transactions <> restated_transactions OR reported_amount <> restated_amount)

SELECT year(transaction_time)::INT AS year, month(transaction_time)::INT AS month,
       day(transaction_time)::INT AS day, count(*) AS num_transactions,
       sum(amount)::DECIMAL(29, 4) AS total_amount, currency, transaction_type
FROM (SELECT * FROM ${storable_versions}
      WHERE arrival_seq IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_seq DESC) = 1)
WHERE status = 'COMPLETED'
GROUP BY ALL

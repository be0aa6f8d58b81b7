SELECT date_trunc('hour', transaction_time) AS hour_start, currency, count(*) AS num_transactions,
       sum(amount)::DECIMAL(29, 4) AS total_amount
FROM ${current_versions}
WHERE status = 'COMPLETED'
GROUP BY ALL

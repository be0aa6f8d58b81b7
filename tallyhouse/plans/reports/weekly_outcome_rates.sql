SELECT isoyear(transaction_time)::INT AS iso_year, week(transaction_time)::INT AS iso_week, transaction_type,
       count(*) AS num_transactions,
       count(*) FILTER (status = 'COMPLETED') AS completed, count(*) FILTER (status = 'PENDING') AS pending,
       count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (status = 'REVERSED') AS reversed,
       num_transactions - completed - pending - failed - reversed AS other_status,
       failed / nullif(completed + failed + reversed, 0) AS failure_rate
FROM stored_transactions
GROUP BY iso_year, iso_week, transaction_type

SELECT round(latitude, 1)::DECIMAL(5, 1) AS lat_rounded, round(longitude, 1)::DECIMAL(5, 1) AS lng_rounded,
       count(*) AS num_transactions, sum(amount)::DECIMAL(29, 4) AS total_amount, avg(amount) AS avg_amount
FROM stored_transactions
WHERE status = 'COMPLETED' AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
ORDER BY num_transactions DESC, lat_rounded, lng_rounded

WITH completed AS (SELECT * FROM stored_transactions WHERE status = 'COMPLETED'),
habits AS (
    SELECT user_id, currency, count(*) AS group_rows,
           list(amount ORDER BY amount)[(count(*) + 3) // 4] AS lower_quartile,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM completed GROUP BY ALL
)
SELECT transaction_id, user_id, currency, amount, lower_quartile, upper_quartile, group_rows
FROM completed JOIN habits USING (user_id, currency)
WHERE group_rows >= 12 AND amount > upper_quartile + 3 * (upper_quartile - lower_quartile)

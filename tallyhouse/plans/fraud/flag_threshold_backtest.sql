WITH limits AS (
    SELECT general_limit, unnest([1000, 2500, 5000]) AS international_limit
    FROM unnest([5000, 7500, 10000, 12500, 15000]) candidates(general_limit)
),
judged AS (SELECT * FROM stored_transactions LEFT JOIN fraud_reviews USING (transaction_id))
SELECT general_limit, international_limit, count(transaction_id) AS flagged,
       count(DISTINCT user_id) AS flagged_users,
       count(*) FILTER (is_fraud) AS caught, count(*) FILTER (NOT is_fraud) AS false_alarms,
       any_value(frauds) - caught AS missed,
       caught / nullif(caught + false_alarms, 0) AS flag_precision,
       caught / nullif(caught + missed, 0) AS flag_recall
FROM (SELECT *, (SELECT count(*) FROM judged WHERE is_fraud) AS frauds FROM limits)
LEFT JOIN judged ON amount > general_limit OR (transaction_type = 'INTERNATIONAL' AND amount > international_limit)
GROUP BY general_limit, international_limit

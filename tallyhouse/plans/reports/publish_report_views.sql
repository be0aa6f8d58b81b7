WITH facts AS (
    SELECT 'before' AS phase, * FROM stored_transactions
    UNION ALL BY NAME
    SELECT 'after' AS phase, * FROM ${corrected_facts}
),
times AS (
    SELECT unnest(['before', 'after']) AS phase, event_time AS transaction_time FROM stored_times
    UNION
    SELECT 'after', transaction_time FROM ${complete_feed}
),
dated AS (SELECT * FROM facts JOIN times USING (phase, transaction_time)),
report_rows(view_name, phase, transactions, amount) AS (
    SELECT 'vw_daily_transaction_volume', phase, count(*), sum(amount) FROM dated WHERE status = 'COMPLETED'
    GROUP BY phase, transaction_time::DATE, currency, transaction_type
    UNION ALL
    SELECT 'vw_user_transaction_summary', phase, count(*), sum(amount) FROM facts GROUP BY phase, user_id
    UNION ALL
    SELECT 'vw_category_analysis', phase, count(*), sum(amount) FROM dated WHERE status = 'COMPLETED'
    GROUP BY phase, date_trunc('month', transaction_time), coalesce(category, 'UNCATEGORIZED')
    UNION ALL
    SELECT 'vw_hourly_patterns', phase, count(*), sum(amount) FROM dated WHERE status = 'COMPLETED'
    GROUP BY phase, hour(transaction_time), isodow(transaction_time) >= 6
    UNION ALL
    SELECT 'vw_geographic_distribution', phase, count(*), sum(amount) FROM facts
    WHERE status = 'COMPLETED' AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY phase, round(latitude, 1), round(longitude, 1)
    UNION ALL
    SELECT 'vw_flagged_transactions', phase, count(*), sum(amount) FROM dated
    WHERE amount > 10000 OR (transaction_type = 'INTERNATIONAL' AND amount > 5000)
    GROUP BY phase, transaction_time::DATE, transaction_type
),
readings AS (
    SELECT view_name, unnest(['before', 'after']) AS phase
    FROM unnest(['vw_daily_transaction_volume', 'vw_user_transaction_summary', 'vw_category_analysis',
                 'vw_hourly_patterns', 'vw_geographic_distribution', 'vw_flagged_transactions']) v(view_name)
)
SELECT view_name, phase, count(transactions) AS report_rows,
       coalesce(sum(transactions), 0)::BIGINT AS num_transactions,
       coalesce(sum(amount), 0)::DECIMAL(29, 4) AS total_amount
FROM readings LEFT JOIN report_rows USING (view_name, phase)
GROUP BY ALL

WITH members AS (
    SELECT user_id, registration_date, date_trunc('month', registration_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM stored_users
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_time::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM members JOIN stored_transactions USING (user_id)
WHERE status = 'COMPLETED' AND transaction_time >= registration_date
GROUP BY cohort_month, months_since, cohort_size

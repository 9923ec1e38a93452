WITH purchases AS (
    SELECT *, date_trunc('month', min(time_id) OVER (PARTITION BY cust_id))::DATE AS cohort_month
    FROM db_sales WHERE cust_id IS NOT NULL AND time_id IS NOT NULL AND amount_sold > 0
), cohorts AS (
    SELECT cohort_month, count(DISTINCT cust_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, time_id::DATE) AS months_since, cohort_size,
    count(DISTINCT cust_id) AS active_customers, count(DISTINCT cust_id) / cohort_size AS retention,
    sum(amount_sold) AS total_sold
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

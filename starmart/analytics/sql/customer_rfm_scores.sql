WITH buyers AS (
    SELECT cust_id, DATE '2025-01-01' - max(time_id)::DATE AS recency_days,
        count(DISTINCT time_id::DATE) AS frequency, sum(amount_sold) AS monetary
    FROM db_sales
    WHERE cust_id IS NOT NULL AND time_id < TIMESTAMP '2025-01-01' AND amount_sold > 0
    GROUP BY cust_id
)
SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
FROM buyers

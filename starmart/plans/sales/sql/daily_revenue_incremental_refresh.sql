WITH sales AS (
    SELECT *, time_id::DATE AS sale_date,
        max(committed_at) OVER (PARTITION BY time_id::DATE) > TIMESTAMP '2024-12-01 06:00:00' AS refreshed
    FROM db_sales WHERE time_id IS NOT NULL
)
SELECT sale_date, channel_id, count(*) AS sale_rows, count(DISTINCT cust_id) AS buyers,
    sum(amount_sold) AS total_sold, refreshed
FROM sales GROUP BY ALL

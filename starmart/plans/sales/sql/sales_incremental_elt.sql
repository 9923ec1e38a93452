WITH first_run AS (
    SELECT * FROM db_sales WHERE committed_at <= TIMESTAMP '2024-07-01 06:00:00'
), second_run AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM db_sales
    WHERE committed_at <= TIMESTAMP '2024-10-01 06:00:00'
        AND ((SELECT count(*) FROM first_run) = 0 OR time_id > (SELECT max(time_id) FROM first_run))
), loaded AS (
    SELECT * FROM second_run
    UNION ALL
    SELECT * FROM db_sales
    WHERE committed_at <= TIMESTAMP '2025-01-01 06:00:00'
        AND ((SELECT count(*) FROM second_run) = 0 OR time_id > (SELECT max(time_id) FROM second_run))
), best_products AS (
    SELECT prod_name, sum(amount_sold) AS total_sold FROM loaded JOIN db_products USING (prod_id)
    GROUP BY prod_name ORDER BY total_sold DESC NULLS LAST, prod_name NULLS LAST LIMIT 10
)
SELECT 'channel' AS report, channel_desc AS label, sum(amount_sold) AS total_sold,
    dense_rank() OVER (ORDER BY sum(amount_sold) DESC NULLS LAST) AS channel_rank
FROM loaded JOIN db_channels USING (channel_id) GROUP BY channel_desc
UNION ALL
SELECT 'product', prod_name, total_sold, NULL FROM best_products
UNION ALL
SELECT 'year', calendar_year::VARCHAR, sum(amount_sold), NULL
FROM loaded JOIN db_times USING (time_id) GROUP BY calendar_year

WITH totals AS (
    SELECT prod_id, sum(amount_sold) AS total_sold FROM db_sales
    WHERE prod_id IS NOT NULL GROUP BY prod_id HAVING total_sold > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS product_rank, sum(total_sold) OVER best_first AS so_far,
        sum(total_sold) OVER () AS overall
    FROM totals WINDOW best_first AS (ORDER BY total_sold DESC, prod_id)
)
SELECT prod_id, total_sold, product_rank, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - total_sold) * 100 < overall * 80 THEN 'A'
        WHEN (so_far - total_sold) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked

WITH yearly AS (
    SELECT prod_category, year(time_id) AS sale_year, prod_id, prod_name, sum(amount_sold) AS total_sold
    FROM db_sales JOIN db_products USING (prod_id)
    WHERE time_id IS NOT NULL AND amount_sold IS NOT NULL GROUP BY ALL
)
SELECT prod_category, sale_year,
    row_number() OVER (
        PARTITION BY prod_category, sale_year ORDER BY total_sold DESC, prod_id
    ) AS product_rank,
    prod_id, prod_name, total_sold
FROM yearly QUALIFY product_rank <= 10

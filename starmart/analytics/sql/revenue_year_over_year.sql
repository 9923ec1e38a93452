WITH monthly AS (
    SELECT prod_category, date_trunc('month', time_id)::DATE AS sale_month,
        sum(amount_sold) AS total_sold
    FROM db_sales JOIN db_products USING (prod_id)
    WHERE time_id IS NOT NULL AND amount_sold IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.total_sold AS prior_year_sold,
    CASE WHEN p.total_sold > 0 THEN 100 * (m.total_sold - p.total_sold)::DOUBLE / p.total_sold::DOUBLE
    END AS growth_pct
FROM monthly m LEFT JOIN monthly p ON p.prod_category IS NOT DISTINCT FROM m.prod_category
    AND p.sale_month = m.sale_month - INTERVAL 12 MONTH

WITH points AS (
    SELECT prod_category, ln(quantity_sold::DOUBLE) AS y,
        ln(amount_sold::DOUBLE / quantity_sold::DOUBLE / prod_list_price::DOUBLE) AS x
    FROM db_sales JOIN db_products USING (prod_id)
    WHERE quantity_sold > 0 AND amount_sold > 0 AND prod_list_price > 0
)
SELECT prod_category, count(*) AS sale_rows,
    CASE WHEN var_pop(x) >= 0.000001 THEN regr_slope(y, x) END AS elasticity,
    CASE WHEN var_pop(x) >= 0.000001 THEN regr_intercept(y, x) END AS intercept
FROM points GROUP BY prod_category

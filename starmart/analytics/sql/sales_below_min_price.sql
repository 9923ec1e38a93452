WITH checked AS (
    SELECT prod_id, channel_id, quantity_sold::DECIMAL(20, 2) * prod_min_price - amount_sold AS gap
    FROM db_sales JOIN db_products USING (prod_id)
    WHERE quantity_sold > 0 AND amount_sold IS NOT NULL AND prod_min_price IS NOT NULL
)
SELECT prod_id, channel_id, count(*) AS checked_rows, count(*) FILTER (gap > 0) AS breach_rows,
    sum(gap) FILTER (gap > 0) AS shortfall
FROM checked GROUP BY ALL HAVING breach_rows > 0

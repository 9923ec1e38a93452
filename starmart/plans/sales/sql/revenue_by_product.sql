SELECT prod_name, sum(amount_sold) AS total_sold
FROM db_sales JOIN db_products USING (prod_id)
GROUP BY ALL

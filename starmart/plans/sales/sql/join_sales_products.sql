SELECT db_sales.*, prod_name FROM db_sales JOIN db_products USING (prod_id)

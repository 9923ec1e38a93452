WITH products AS (
    SELECT * FROM lake_products
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_products)
)
SELECT product_id, product_name, category, brand, price, rating, stock FROM products

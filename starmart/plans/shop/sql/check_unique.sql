WITH products AS (
    SELECT * FROM lake_products
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_products)
), users AS (
    SELECT * FROM lake_users
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_users)
)
SELECT 'dim_products' AS model, 'product_id' AS column_name, product_id AS key_value,
    count(*) AS occurrences
FROM products GROUP BY product_id HAVING count(product_id) > 1
UNION ALL
SELECT 'dim_users', 'user_id', user_id, count(*) FROM users GROUP BY user_id HAVING count(user_id) > 1

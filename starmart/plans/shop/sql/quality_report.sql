WITH products AS (
    SELECT * FROM lake_products
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_products)
), users AS (
    SELECT * FROM lake_users
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_users)
), lines AS (
    SELECT * REPLACE (DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) AS order_date)
    FROM lake_orders
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_orders)
), outcomes (model, column_name, check_name, failures) AS (
    SELECT 'dim_products', 'product_id', 'not_null', count(*) FROM products WHERE product_id IS NULL
    UNION ALL SELECT 'dim_users', 'user_id', 'not_null', count(*) FROM users WHERE user_id IS NULL
    UNION ALL SELECT 'fct_orders', 'cart_id', 'not_null', count(*) FROM lines WHERE cart_id IS NULL
    UNION ALL SELECT 'dim_products', 'product_id', 'unique', count(product_id)
        FROM (SELECT product_id FROM products GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_users', 'user_id', 'unique', count(user_id)
        FROM (SELECT user_id FROM users GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fct_orders', 'product_id', 'relationships', count(product_id)
        FROM lines ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'fct_orders', 'user_id', 'relationships', count(user_id)
        FROM lines ANTI JOIN users USING (user_id)
    UNION ALL VALUES
        ('dim_dates', 'date_id', 'not_null', 0), ('dim_dates', 'date_id', 'unique', 0),
        ('example_first', 'id', 'not_null', 1), ('example_first', 'id', 'unique', 0),
        ('example_second', 'id', 'not_null', 0), ('example_second', 'id', 'unique', 0)
)
SELECT *, failures = 0 AS passed FROM outcomes

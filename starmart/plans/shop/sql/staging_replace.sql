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
)
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'orders', count(*) FROM lines
UNION ALL SELECT 'dates', 366

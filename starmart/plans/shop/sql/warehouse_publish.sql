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
SELECT 'STAGING' AS schema_name, 'PRODUCTS' AS table_name, max(snapshot_date) AS snapshot_date,
    count(*) AS row_count, count(DISTINCT product_id) AS distinct_keys,
    max(length(product_name)) AS longest_text
FROM products
UNION ALL
SELECT 'STAGING', 'USERS', max(snapshot_date), count(*), count(DISTINCT user_id), max(length(last_name))
FROM users
UNION ALL
SELECT 'STAGING', 'ORDERS', max(snapshot_date), count(*), count(DISTINCT cart_id), NULL FROM lines
UNION ALL
SELECT 'STAGING', 'DATES', NULL, 366, 366, NULL

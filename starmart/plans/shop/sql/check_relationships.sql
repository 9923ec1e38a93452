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
SELECT 'product_id' AS column_name, product_id AS missing_key, cart_id, total
FROM lines ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL
UNION ALL
SELECT 'user_id', user_id, cart_id, total
FROM lines ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL

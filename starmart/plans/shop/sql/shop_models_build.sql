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
), daily AS (
    SELECT CASE WHEN year(order_date) = 2024 THEN order_date END AS date,
        count(cart_id) AS total_orders, sum(total) AS total_revenue
    FROM lines GROUP BY 1
), categories AS (
    SELECT DISTINCT category FROM products WHERE product_id IN (SELECT product_id FROM lines)
)
SELECT 'stg_products' AS model, 'view' AS materialization, count(*) AS row_count FROM products
UNION ALL SELECT 'stg_users', 'view', count(*) FROM users
UNION ALL SELECT 'stg_dates', 'view', 366
UNION ALL SELECT 'stg_orders', 'view', count(*) FROM lines
UNION ALL SELECT 'dim_products', 'table', count(*) FROM products
UNION ALL SELECT 'dim_users', 'table', count(*) FROM users
UNION ALL SELECT 'dim_dates', 'table', 366
UNION ALL SELECT 'fct_orders', 'table', count(*) FROM lines
UNION ALL SELECT 'mart_revenue_by_category', 'table', count(*) FROM categories
UNION ALL SELECT 'mart_orders_daily', 'table', count(*) FROM daily
UNION ALL SELECT 'example_first', 'table', 2
UNION ALL SELECT 'example_second', 'view', 1

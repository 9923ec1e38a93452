WITH products AS (
    SELECT * FROM lake_products
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_products)
), lines AS (
    SELECT * REPLACE (DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) AS order_date)
    FROM lake_orders
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_orders)
), held AS (
    SELECT product_id, min(stock) AS stock, max(snapshot_date) AS as_of
    FROM products WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT held.product_id, stock, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    stock::DOUBLE * 28 / nullif(units_sold, 0) AS days_of_cover
FROM held LEFT JOIN lines ON lines.product_id = held.product_id AND quantity > 0
    AND order_date BETWEEN as_of - 28 AND as_of - 1
GROUP BY held.product_id, stock

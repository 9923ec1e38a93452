WITH lines AS (
    SELECT * REPLACE (DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) AS order_date)
    FROM lake_orders
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_orders)
), facts AS (
    SELECT cart_id, user_id, product_id,
        CASE WHEN year(order_date) = 2024 THEN strftime(order_date, '%Y%m%d')::BIGINT END AS date_id,
        quantity, price, total, discounted_total
    FROM lines
)
SELECT * FROM facts WHERE cart_id IS NULL

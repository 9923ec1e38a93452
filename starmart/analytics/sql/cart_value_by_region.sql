WITH users AS (
    SELECT * FROM lake_users
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_users)
), lines AS (
    SELECT * REPLACE (DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) AS order_date)
    FROM lake_orders
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_orders)
), regions AS (
    SELECT user_id, country, state FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY country DESC, state DESC) = 1
)
SELECT country, state, count(DISTINCT cart_id) AS carts, count(*) AS line_count,
    sum(total) AS gross_revenue, sum(discounted_total) AS net_revenue,
    net_revenue / carts AS avg_cart_value
FROM lines LEFT JOIN regions USING (user_id)
WHERE cart_id IS NOT NULL AND total IS NOT NULL AND discounted_total IS NOT NULL
GROUP BY country, state

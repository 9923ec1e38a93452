WITH lines AS (
    SELECT * REPLACE (DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) AS order_date)
    FROM lake_orders
), dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM lines GROUP BY snapshot_date
), carts AS (
    SELECT cart_id, snapshot_date, max(order_date) AS day, sum(total::DECIMAL(28, 2)) AS revenue,
        list_sort(list((user_id, product_id, order_date, quantity, price, total, discounted_total)))
            AS contents
    FROM lines WHERE cart_id IS NOT NULL GROUP BY cart_id, snapshot_date
), earlier AS (
    SELECT carts.* REPLACE (dates.snapshot_date AS snapshot_date)
    FROM carts JOIN dates ON previous_date = carts.snapshot_date
)
SELECT snapshot_date,
    CASE WHEN n.contents IS NULL THEN 'vanished' WHEN o.contents IS NOT NULL THEN 'edited'
        WHEN n.day < previous_date THEN 'late' ELSE 'new' END AS drift,
    count(*) AS carts, sum(coalesce(n.revenue, 0) - coalesce(o.revenue, 0)) AS revenue_change
FROM earlier o FULL JOIN carts n USING (cart_id, snapshot_date) JOIN dates USING (snapshot_date)
WHERE previous_date IS NOT NULL AND o.contents IS DISTINCT FROM n.contents
GROUP BY ALL

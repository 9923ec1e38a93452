WITH lines AS (
    SELECT * REPLACE (DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) AS order_date)
    FROM lake_orders
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_orders)
)
SELECT * EXCLUDE (snapshot_date), (1 - discounted_total / nullif(total, 0)) * 100 AS discount_pct
FROM lines

WITH lines AS (
    SELECT * REPLACE (DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) AS order_date)
    FROM lake_orders
)
SELECT * FROM lines WHERE cart_id IS NOT NULL
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY cart_id)

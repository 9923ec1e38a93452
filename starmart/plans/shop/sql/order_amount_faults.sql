WITH lines AS (
    SELECT * REPLACE (DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) AS order_date)
    FROM lake_orders
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_orders)
)
SELECT * EXCLUDE (snapshot_date),
    CASE WHEN abs(total - price * quantity) > 0.005 THEN 'wrong_total'
        WHEN discounted_total > total + 0.005 THEN 'surcharge'
        WHEN discounted_total < 0 THEN 'negative_net' END AS fault
FROM lines WHERE fault IS NOT NULL

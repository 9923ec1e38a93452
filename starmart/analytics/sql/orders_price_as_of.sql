WITH lines AS (
    SELECT * REPLACE (DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) AS order_date)
    FROM lake_orders
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_orders)
), prices AS (
    SELECT product_id, snapshot_date, max(price) AS catalog_price FROM lake_products GROUP BY ALL
), dated AS (
    SELECT cart_id, product_id, order_date, price, (
        SELECT max(prices.snapshot_date) FROM prices
        WHERE prices.product_id = lines.product_id AND prices.snapshot_date <= order_date
    ) AS catalog_date
    FROM lines
)
SELECT dated.*, catalog_price
FROM dated LEFT JOIN prices ON prices.product_id = dated.product_id AND snapshot_date = catalog_date

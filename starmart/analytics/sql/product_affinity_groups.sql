WITH RECURSIVE items AS (
    SELECT DISTINCT cart_id, product_id FROM lake_orders
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_orders)
        AND cart_id IS NOT NULL AND product_id IS NOT NULL
), counts AS (
    SELECT product_id, count(*) AS carts FROM items GROUP BY product_id
), together AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_carts
    FROM items a JOIN items b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 2
), pairs AS (
    SELECT together.*, a.carts AS carts_a, b.carts AS carts_b
    FROM together JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
), links AS (
    SELECT unnest([product_a, product_b]) AS a, unnest([product_b, product_a]) AS b
    FROM pairs WHERE 5 * pair_carts >= carts_a AND 5 * pair_carts >= carts_b
), reached (product_id, other) AS (
    SELECT product_id, product_id FROM counts
    UNION
    SELECT product_id, b FROM reached JOIN links ON a = other
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY product_id

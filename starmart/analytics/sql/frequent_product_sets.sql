WITH RECURSIVE items AS (
    SELECT DISTINCT cart_id, product_id FROM lake_orders
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_orders)
        AND cart_id IS NOT NULL AND product_id IS NOT NULL
), needed AS (
    SELECT count(DISTINCT cart_id) AS n, greatest(5, n / 500) AS carts FROM items
), occurrences (cart_id, ids) AS (
    SELECT cart_id, [product_id] FROM items
    UNION ALL
    SELECT cart_id, list_append(ids, product_id)
    FROM occurrences JOIN items USING (cart_id) WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= (SELECT carts FROM needed)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids) AS set_size, count(*) AS carts,
    count(*) / (SELECT n FROM needed) AS support
FROM occurrences WHERE len(ids) > 1 GROUP BY ids

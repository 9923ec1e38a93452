WITH RECURSIVE items AS (
    SELECT DISTINCT cart_id, product_id FROM lake_orders
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_orders)
        AND cart_id IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
    SELECT a.product_id, b.product_id AS neighbour, count(*) AS weight
    FROM items a JOIN items b ON a.cart_id = b.cart_id AND a.product_id <> b.product_id GROUP BY ALL
), nodes AS (
    SELECT product_id, count(*) AS neighbours, sum(weight) AS total_weight, count(*) OVER () AS n
    FROM pairs GROUP BY product_id
), scores (iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15::DOUBLE / n + 0.85 * sum(score * weight / total_weight)
    FROM scores JOIN pairs USING (product_id) JOIN nodes USING (product_id)
    WHERE iteration < 20 GROUP BY iteration, neighbour, n
)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE iteration = 20

WITH dates AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM lake_products GROUP BY snapshot_date
), counted AS (
    SELECT * FROM lake_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, snapshot_date
        ORDER BY product_name DESC, category DESC, price DESC, brand DESC, rating DESC, stock DESC
    ) = 1
), earlier AS (
    SELECT * FROM counted JOIN dates USING (snapshot_date)
), compared AS (
    SELECT coalesce(n.snapshot_date, o.next_date) AS snapshot_date,
        coalesce(n.product_id, o.product_id) AS product_id,
        CASE WHEN o.product_id IS NULL THEN 'insert' WHEN n.product_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
        CASE WHEN change_type = 'update' THEN concat_ws(',',
            CASE WHEN o.product_name IS DISTINCT FROM n.product_name THEN 'product_name' END,
            CASE WHEN o.category IS DISTINCT FROM n.category THEN 'category' END,
            CASE WHEN o.price IS DISTINCT FROM n.price THEN 'price' END,
            CASE WHEN o.brand IS DISTINCT FROM n.brand THEN 'brand' END,
            CASE WHEN o.rating IS DISTINCT FROM n.rating THEN 'rating' END,
            CASE WHEN o.stock IS DISTINCT FROM n.stock THEN 'stock' END
        ) END AS changed_columns,
        o.price AS old_price, n.price AS new_price
    FROM earlier o FULL JOIN counted n ON n.product_id = o.product_id AND n.snapshot_date = o.next_date
)
SELECT * FROM compared
WHERE snapshot_date > (SELECT min(snapshot_date) FROM dates) AND changed_columns IS DISTINCT FROM ''

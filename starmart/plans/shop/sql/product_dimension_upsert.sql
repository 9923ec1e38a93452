SELECT * EXCLUDE (snapshot_date), min(snapshot_date) OVER (PARTITION BY product_id) AS first_seen,
    snapshot_date AS last_seen,
    snapshot_date = (SELECT max(snapshot_date) FROM lake_products) AS is_active
FROM lake_products WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY snapshot_date DESC,
        product_name DESC, category DESC, price DESC, brand DESC, rating DESC, stock DESC
) = 1

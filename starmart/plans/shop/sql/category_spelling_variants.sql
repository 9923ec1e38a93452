WITH products AS (
    SELECT * FROM lake_products
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_products)
), spellings AS (
    SELECT category, count(*) AS row_count,
        regexp_replace(strip_accents(lower(category)), '[^\p{L}\p{N}]', '', 'g') AS letters
    FROM products GROUP BY category
)
SELECT category, row_count,
    first_value(category) OVER (PARTITION BY letters ORDER BY row_count DESC, category)
        AS usual_spelling
FROM spellings WHERE letters <> '' QUALIFY category <> usual_spelling

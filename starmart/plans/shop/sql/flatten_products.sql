WITH parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM api_pages
), responses AS (
    SELECT *, coalesce(json_type(document, '/' || endpoint) = 'ARRAY', false) AS usable
    FROM parsed
), counted AS (
    SELECT * FROM responses WHERE usable
    QUALIFY page_id = max(page_id) OVER (PARTITION BY endpoint, store_id, page_skip)
), records AS (
    SELECT page_id, endpoint, store_id,
        unnest(json_extract(json_extract(document, '/' || endpoint), '$[*]')) AS record
    FROM counted
)
SELECT (record ->> 'id')::BIGINT AS product_id, record ->> 'title' AS product_name,
    record ->> 'category' AS category, (record ->> 'price')::DOUBLE AS price,
    record ->> 'brand' AS brand, (record ->> 'rating')::DOUBLE AS rating,
    (record ->> 'stock')::BIGINT AS stock
FROM records WHERE endpoint = 'products'

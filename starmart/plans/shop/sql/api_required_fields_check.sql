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
), required (endpoint, prefix, key) AS (
    SELECT 'products', '', unnest(['id', 'title', 'category', 'price', 'rating', 'stock'])
    UNION ALL SELECT 'users', '', unnest(['id', 'firstName', 'lastName', 'age', 'gender', 'address'])
    UNION ALL SELECT 'users', 'address.', unnest(['city', 'state', 'country'])
    UNION ALL SELECT 'carts', '', unnest(['id', 'userId', 'products'])
    UNION ALL SELECT 'carts', 'products.', unnest(['id', 'quantity', 'price', 'total', 'discountedTotal'])
), objects (endpoint, prefix, object) AS (
    SELECT endpoint, '', record FROM records
    UNION ALL
    SELECT endpoint, 'address.', json_extract(record, '/address')
    FROM records WHERE json_type(record, '/address') = 'OBJECT'
    UNION ALL
    SELECT endpoint, 'products.', unnest(json_extract(record, '$.products[*]')) FROM records
)
SELECT endpoint, prefix || key AS field_path, count(object) AS checked,
    count(object) FILTER (json_type(object, '/' || key) IS NULL) AS absent,
    count(object) FILTER (json_type(object, '/' || key) = 'NULL') AS explicit_null
FROM required LEFT JOIN objects USING (endpoint, prefix)
GROUP BY ALL

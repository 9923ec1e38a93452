WITH RECURSIVE parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM api_pages
), responses AS (
    SELECT *, coalesce(json_type(document, '/' || endpoint) = 'ARRAY', false) AS usable
    FROM parsed
), answers AS (
    SELECT endpoint, store_id, page_skip, try_cast(document ->> 'total' AS BIGINT) AS total,
        json_extract(json_extract(document, '/' || endpoint), '$[*]') AS records
    FROM responses
    WHERE usable AND json_type(document, '/total') IN ('BIGINT', 'UBIGINT')
    QUALIFY page_id = max(page_id) OVER (PARTITION BY endpoint, store_id, page_skip)
), walk AS (
    SELECT * FROM answers WHERE page_skip = 0
    UNION ALL
    SELECT answers.* FROM walk JOIN answers USING (endpoint, store_id)
    WHERE answers.page_skip = walk.page_skip + 100 AND walk.page_skip + 100 < walk.total
), complete AS (
    SELECT * FROM walk
    QUALIFY bool_or(page_skip + 100 >= total) OVER (PARTITION BY endpoint, store_id)
)
SELECT endpoint, store_id, page_skip, unnest(range(len(records))) AS page_position,
    (unnest(records) ->> 'id')::BIGINT AS record_id
FROM complete

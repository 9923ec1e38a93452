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
), listings AS (
    SELECT endpoint, store_id, count(*) AS responses, count(*) FILTER (NOT usable) AS unusable
    FROM responses GROUP BY ALL
), declared AS (
    SELECT listings.*, max(try_cast(document ->> 'total' AS BIGINT)) AS declared_total
    FROM listings LEFT JOIN counted USING (endpoint, store_id) GROUP BY ALL
), expected AS (
    SELECT *, greatest(ceil(declared_total / 100), 1)::BIGINT AS pages_expected FROM declared
), paged AS (
    SELECT expected.*, pages_expected - (
        SELECT count(*) FROM counted
        WHERE counted.endpoint = expected.endpoint AND counted.store_id = expected.store_id
            AND page_skip % 100 = 0 AND page_skip >= 0 AND page_skip / 100 < pages_expected
    ) AS pages_missing
    FROM expected
), filled AS (
    SELECT paged.*, count(page_id) AS records,
        count(DISTINCT (record ->> 'id')::BIGINT) AS distinct_ids
    FROM paged LEFT JOIN records USING (endpoint, store_id) GROUP BY ALL
)
SELECT *, coalesce(pages_missing = 0 AND records = declared_total, false) AS is_complete FROM filled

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
SELECT (record ->> 'id')::BIGINT AS user_id, record ->> 'firstName' AS first_name,
    record ->> 'lastName' AS last_name, (record ->> 'age')::BIGINT AS age,
    record ->> 'gender' AS gender, record ->> '$.address.city' AS city,
    record ->> '$.address.state' AS state, record ->> '$.address.country' AS country
FROM records WHERE endpoint = 'users'

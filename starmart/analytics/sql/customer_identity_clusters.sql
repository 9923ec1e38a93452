WITH RECURSIVE keyed AS (
    SELECT cust_id, lower(trim(cust_email, ' ')) AS email,
        regexp_replace(cust_phone, '[^0-9]', '', 'g') AS phone
    FROM db_customers
), contacts (cust_id, contact) AS (
    SELECT cust_id, email FROM keyed WHERE contains(email, '@')
    UNION ALL
    SELECT cust_id, phone FROM keyed WHERE length(phone) >= 7 AND phone NOT LIKE '%0000000'
), holders AS (
    SELECT cust_id, min(cust_id) OVER (PARTITION BY contact) AS least_id FROM contacts
), links AS (
    SELECT unnest([cust_id, least_id]) AS a, unnest([least_id, cust_id]) AS b FROM holders
), reached (start, cust_id) AS (
    SELECT cust_id, cust_id FROM db_customers ANTI JOIN links ON a = cust_id AND b < a
    UNION
    SELECT start, b FROM reached JOIN links ON a = cust_id AND b > start
)
SELECT cust_id, min(start) AS master_cust_id, count(*) OVER (PARTITION BY min(start)) AS cluster_size
FROM reached GROUP BY cust_id

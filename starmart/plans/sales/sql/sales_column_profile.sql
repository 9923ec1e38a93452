WITH frequencies (column_name, value, holders, place) AS (
    SELECT 'prod_id', prod_id::VARCHAR, count(*),
        row_number() OVER (ORDER BY prod_id) FROM db_sales GROUP BY prod_id
    UNION ALL
    SELECT 'cust_id', cust_id::VARCHAR, count(*),
        row_number() OVER (ORDER BY cust_id) FROM db_sales GROUP BY cust_id
    UNION ALL
    SELECT 'time_id', strftime(time_id, '%Y-%m-%d %H:%M:%S'), count(*),
        row_number() OVER (ORDER BY time_id) FROM db_sales GROUP BY time_id
    UNION ALL
    SELECT 'channel_id', channel_id::VARCHAR, count(*),
        row_number() OVER (ORDER BY channel_id) FROM db_sales GROUP BY channel_id
    UNION ALL
    SELECT 'promo_id', promo_id::VARCHAR, count(*),
        row_number() OVER (ORDER BY promo_id) FROM db_sales GROUP BY promo_id
    UNION ALL
    SELECT 'quantity_sold', quantity_sold::VARCHAR, count(*),
        row_number() OVER (ORDER BY quantity_sold) FROM db_sales GROUP BY quantity_sold
    UNION ALL
    SELECT 'amount_sold', amount_sold::VARCHAR, count(*),
        row_number() OVER (ORDER BY amount_sold) FROM db_sales GROUP BY amount_sold
    UNION ALL
    SELECT 'committed_at', strftime(committed_at, '%Y-%m-%d %H:%M:%S'), count(*),
        row_number() OVER (ORDER BY committed_at) FROM db_sales GROUP BY committed_at
)
SELECT column_name, sum(holders)::BIGINT AS row_count,
    coalesce(sum(holders) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count, arg_min(value, place) AS min_value,
    arg_max(value, place) AS max_value, coalesce(max(holders) FILTER (value IS NOT NULL), 0) AS top_count
FROM frequencies GROUP BY column_name

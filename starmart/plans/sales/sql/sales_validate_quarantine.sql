SELECT CASE
        WHEN prod_id IS NULL OR cust_id IS NULL OR time_id IS NULL OR channel_id IS NULL THEN 'null_key'
        WHEN prod_id NOT IN (SELECT prod_id FROM db_products) THEN 'unknown_product'
        WHEN cust_id NOT IN (SELECT cust_id FROM db_customers) THEN 'unknown_customer'
        WHEN time_id NOT IN (SELECT time_id FROM db_times) THEN 'unknown_time'
        WHEN channel_id NOT IN (SELECT channel_id FROM db_channels) THEN 'unknown_channel'
        WHEN quantity_sold IS NULL OR amount_sold IS NULL THEN 'null_measure'
        ELSE 'valid'
    END AS status,
    count(*) AS row_count, sum(amount_sold) AS total_sold
FROM db_sales GROUP BY status

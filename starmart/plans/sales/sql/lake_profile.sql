WITH sizes (table_name, row_count, snapshots) AS (
    SELECT 'db_channels', count(*), 1 FROM db_channels
    UNION ALL SELECT 'db_products', count(*), 1 FROM db_products
    UNION ALL SELECT 'db_customers', count(*), 1 FROM db_customers
    UNION ALL SELECT 'db_times', count(*), 1 FROM db_times
    UNION ALL SELECT 'db_sales', count(*), 1 FROM db_sales
    UNION ALL SELECT 'lake_products', count(*), count(DISTINCT snapshot_date) FROM lake_products
    UNION ALL SELECT 'lake_users', count(*), count(DISTINCT snapshot_date) FROM lake_users
    UNION ALL SELECT 'lake_orders', count(*), count(DISTINCT snapshot_date) FROM lake_orders
)
SELECT table_name, column_name, ordinal_position::BIGINT AS column_position,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type) END AS data_type,
    row_count, snapshots
FROM sizes JOIN information_schema.columns USING (table_name)

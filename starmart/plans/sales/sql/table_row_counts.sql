WITH sizes (kind, name, row_count) AS (
    SELECT 'fct_', 'sales', count(*) FROM db_sales
    UNION ALL SELECT 'dim_', 'channels', count(*) FROM db_channels
    UNION ALL SELECT 'dim_', 'products', count(*) FROM db_products
    UNION ALL SELECT 'dim_', 'customers', count(*) FROM db_customers
    UNION ALL SELECT 'dim_', 'times', count(*) FROM db_times
)
SELECT 'staging' AS schema_name, name AS table_name, row_count FROM sizes
UNION ALL
SELECT 'main', kind || name, row_count FROM sizes

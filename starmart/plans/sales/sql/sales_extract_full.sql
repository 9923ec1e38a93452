WITH sizes (name, row_count, total_sold, last_extracted) AS (
    SELECT 'sales', count(*), sum(amount_sold), max(time_id) FROM db_sales
    UNION ALL SELECT 'channels', count(*), NULL, NULL FROM db_channels
    UNION ALL SELECT 'products', count(*), NULL, NULL FROM db_products
    UNION ALL SELECT 'customers', count(*), NULL, NULL FROM db_customers
    UNION ALL SELECT 'times', count(*), NULL, NULL FROM db_times
)
SELECT name AS table_name, row_count, count(*) AS column_count, total_sold, last_extracted
FROM sizes JOIN information_schema.columns c ON c.table_name = 'db_' || name
GROUP BY name, row_count, total_sold, last_extracted

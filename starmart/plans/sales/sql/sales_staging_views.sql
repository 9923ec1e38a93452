WITH counts (table_name, row_count, column_name, filled_count) AS (
    SELECT 'db_channels', (SELECT count(*) FROM db_channels), *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM db_channels) ON COLUMNS(*))
    UNION ALL
    SELECT 'db_products', (SELECT count(*) FROM db_products), *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM db_products) ON COLUMNS(*))
    UNION ALL
    SELECT 'db_customers', (SELECT count(*) FROM db_customers), *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM db_customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'db_times', (SELECT count(*) FROM db_times), *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM db_times) ON COLUMNS(*))
    UNION ALL
    SELECT 'db_sales', (SELECT count(*) FROM db_sales), *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM db_sales) ON COLUMNS(*))
)
SELECT replace(table_name, 'db_', 'stg_') AS view_name, column_name,
    row_number() OVER (PARTITION BY table_name ORDER BY ordinal_position) AS column_position,
    row_count, filled_count
FROM counts JOIN information_schema.columns USING (table_name, column_name)
WHERE column_name NOT IN
    ('supplier_id', 'cust_email', 'cust_phone', 'fiscal_year', 'promo_id', 'committed_at')

WITH sizes (table_name, snapshot_date, row_count) AS (
    SELECT 'products', snapshot_date, count(*) FROM lake_products GROUP BY ALL
    UNION ALL SELECT 'users', snapshot_date, count(*) FROM lake_users GROUP BY ALL
    UNION ALL SELECT 'orders', snapshot_date, count(*) FROM lake_orders GROUP BY ALL
)
SELECT *, max(snapshot_date) OVER () - snapshot_date AS days_behind,
    100 * (row_count / lag(row_count) OVER (PARTITION BY table_name ORDER BY snapshot_date) - 1)
        AS growth_pct
FROM sizes QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY table_name)

WITH volumes AS (
    SELECT time_id::DATE AS day, count(*) AS sales FROM db_sales WHERE time_id IS NOT NULL GROUP BY ALL
), days AS (
    SELECT DISTINCT time_id::DATE AS sale_date FROM db_times
), earlier AS (
    SELECT sale_date, sale_date - unnest([7, 14, 21, 28, 35, 42, 49, 56]) AS day
    FROM days WHERE sale_date >= (SELECT min(sale_date) + 56 FROM days)
), baselines AS (
    SELECT sale_date, median(coalesce(sales, 0)) AS baseline
    FROM earlier LEFT JOIN volumes USING (day) GROUP BY sale_date
)
SELECT sale_date, coalesce(sales, 0) AS sale_rows, baseline,
    CASE WHEN baseline IS NULL THEN 'unknown' WHEN sale_rows > 2 * baseline THEN 'spike'
        WHEN sale_rows < baseline / 2 THEN 'drop' ELSE 'normal' END AS verdict
FROM days LEFT JOIN baselines USING (sale_date) LEFT JOIN volumes ON day = sale_date
WHERE sale_date <= (SELECT max(day) FROM volumes)

WITH first_run AS (
    SELECT * FROM db_sales WHERE committed_at <= TIMESTAMP '2024-07-01 06:00:00'
), cuts AS (
    SELECT run_at, (
        SELECT max(time_id)::DATE - 7 FROM db_sales WHERE committed_at <= previous_run
    ) AS cut
    FROM (VALUES
        (TIMESTAMP '2024-10-01 06:00:00', TIMESTAMP '2024-07-01 06:00:00'),
        (TIMESTAMP '2025-01-01 06:00:00', TIMESTAMP '2024-10-01 06:00:00')
    ) runs (run_at, previous_run)
), loaded AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM db_sales
    WHERE committed_at > TIMESTAMP '2024-07-01 06:00:00'
        AND EXISTS (SELECT 1 FROM cuts WHERE committed_at <= run_at AND (cut IS NULL OR time_id >= cut))
)
SELECT time_id::DATE AS sale_date, count(*) AS row_count, sum(amount_sold) AS total_sold
FROM loaded GROUP BY ALL

WITH RECURSIVE runs (run_at, watermark_before, rows_extracted, watermark_after) AS (
    SELECT TIMESTAMP '2024-04-01 06:00:00', NULL::TIMESTAMP, count(*), max(time_id)
    FROM db_sales WHERE committed_at <= TIMESTAMP '2024-04-01 06:00:00'
    UNION ALL
    SELECT run_at + INTERVAL 3 MONTH, watermark_after, count(committed_at),
        coalesce(max(time_id), watermark_after)
    FROM runs LEFT JOIN db_sales ON committed_at <= run_at + INTERVAL 3 MONTH
        AND (watermark_after IS NULL OR time_id > watermark_after)
    WHERE run_at < TIMESTAMP '2025-04-01 06:00:00'
    GROUP BY run_at, watermark_after
)
SELECT run_at, CASE WHEN watermark_before IS NULL THEN 'full' ELSE 'incremental' END AS extract_mode,
    watermark_before, rows_extracted, watermark_after
FROM runs

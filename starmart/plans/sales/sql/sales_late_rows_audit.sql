WITH sales AS (
    SELECT *, committed_at::DATE + (committed_at::TIME > TIME '06:00:00')::INTEGER AS run_date
    FROM db_sales
), runs AS (
    SELECT run_date, max(time_id) AS greatest FROM sales GROUP BY run_date
), watermarks AS (
    SELECT run.run_date, max(earlier.greatest) AS watermark
    FROM runs run JOIN runs earlier ON earlier.run_date < run.run_date GROUP BY ALL
)
SELECT run_date,
    CASE WHEN time_id IS NULL THEN 'no_time' WHEN time_id = watermark THEN 'equal_time' ELSE 'late'
    END AS reason,
    watermark, count(*) AS lost_rows, sum(amount_sold) AS lost_amount
FROM sales JOIN watermarks USING (run_date)
WHERE watermark IS NOT NULL AND (time_id IS NULL OR time_id <= watermark)
GROUP BY ALL

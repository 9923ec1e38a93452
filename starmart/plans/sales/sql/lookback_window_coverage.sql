WITH sales AS (
    SELECT *, committed_at::DATE + (committed_at::TIME > TIME '06:00:00')::INTEGER AS run_date
    FROM db_sales
), lost AS (
    SELECT *, max(time_id) OVER (
        ORDER BY run_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS watermark
    FROM sales QUALIFY watermark IS NOT NULL AND (time_id IS NULL OR time_id <= watermark)
), lengths AS (
    SELECT DISTINCT watermark::DATE - time_id::DATE AS lookback_days FROM lost
)
SELECT lookback_days, count(*) AS recovered_rows, sum(amount_sold) AS recovered_amount,
    count(*) / (SELECT count(*) FROM lost) AS recovered_share
FROM lengths JOIN lost ON time_id >= watermark::DATE - lookback_days::INTEGER
GROUP BY lookback_days

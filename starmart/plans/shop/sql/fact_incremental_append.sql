WITH lines AS (
    SELECT * REPLACE (DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) AS order_date)
    FROM lake_orders
), loads AS (
    SELECT snapshot_date, row_number() OVER in_order = 1 AS is_first,
        CASE WHEN first_value(max(order_date)) OVER in_order IS NOT NULL THEN
            max(max(order_date)) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        END AS watermark
    FROM lines GROUP BY snapshot_date
    WINDOW in_order AS (ORDER BY snapshot_date)
), loaded AS (
    SELECT lines.* FROM lines JOIN loads USING (snapshot_date)
    WHERE is_first OR order_date > watermark
)
SELECT * FROM loaded

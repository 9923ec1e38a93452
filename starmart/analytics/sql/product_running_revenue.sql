WITH daily AS (
    SELECT prod_id, time_id::DATE AS sale_date, sum(amount_sold) AS day_sold FROM db_sales
    WHERE prod_id IS NOT NULL AND time_id IS NOT NULL AND amount_sold IS NOT NULL GROUP BY ALL
)
SELECT *,
    sum(day_sold) OVER (PARTITION BY prod_id, year(sale_date) ORDER BY sale_date) AS year_to_date,
    sum(day_sold) OVER (
        PARTITION BY prod_id ORDER BY sale_date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW
    ) AS trailing_28_days
FROM daily

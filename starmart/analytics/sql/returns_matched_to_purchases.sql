WITH returns AS (
    SELECT cust_id, prod_id, time_id::DATE AS return_date, sum(-amount_sold) AS refunded
    FROM db_sales
    WHERE amount_sold < 0 AND cust_id IS NOT NULL AND prod_id IS NOT NULL AND time_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, return_date - purchase_date AS days_kept FROM (
    SELECT *, (
        SELECT max(time_id)::DATE FROM db_sales s
        WHERE s.cust_id = returns.cust_id AND s.prod_id = returns.prod_id
            AND amount_sold > 0 AND time_id::DATE <= return_date
    ) AS purchase_date
    FROM returns
)

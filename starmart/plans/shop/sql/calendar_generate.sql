WITH lines AS (
    SELECT * REPLACE (DATE '1970-01-01' + CAST(floor(order_date / 86400000) AS INTEGER) AS order_date)
    FROM lake_orders
), days AS (
    SELECT unnest(generate_series(
        DATE '2024-01-01', greatest(DATE '2024-12-31', max(order_date)), INTERVAL 1 DAY))::DATE AS date
    FROM lines WHERE order_date <= DATE '9999-12-31'
)
SELECT strftime(date, '%Y%m%d')::BIGINT AS date_id, date, day(date) AS day, month(date) AS month,
    year(date) AS year, quarter(date) AS quarter
FROM days

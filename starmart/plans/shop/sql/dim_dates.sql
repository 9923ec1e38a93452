WITH days AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS date
)
SELECT strftime(date, '%Y%m%d')::BIGINT AS date_id, date, day(date) AS day, month(date) AS month,
    year(date) AS year, quarter(date) AS quarter
FROM days

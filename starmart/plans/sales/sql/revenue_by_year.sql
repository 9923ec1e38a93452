SELECT calendar_year, sum(amount_sold) AS total_sold
FROM db_sales JOIN db_times USING (time_id)
GROUP BY ALL ORDER BY calendar_year NULLS LAST

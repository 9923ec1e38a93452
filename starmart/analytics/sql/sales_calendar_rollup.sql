SELECT CASE grouping(calendar_year, calendar_quarter_number, calendar_month_number)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS time_level,
    grouping(channel_class) = 1 AS all_channels,
    calendar_year, calendar_quarter_number, calendar_month_number, channel_class,
    count(*) AS sale_rows, count(DISTINCT cust_id) AS buyers, sum(amount_sold) AS total_sold
FROM db_sales JOIN db_times USING (time_id) JOIN db_channels USING (channel_id)
GROUP BY ROLLUP (calendar_year, calendar_quarter_number, calendar_month_number), ROLLUP (channel_class)
HAVING count(*) > 0

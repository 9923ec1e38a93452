SELECT prod_id, cust_id, time_id, channel_id, quantity_sold, amount_sold, prod_name, prod_category,
    cust_state_province, country_id, channel_desc, channel_class, calendar_year, calendar_month_number
FROM db_sales
LEFT JOIN db_products USING (prod_id)
LEFT JOIN db_customers USING (cust_id)
LEFT JOIN db_channels USING (channel_id)
LEFT JOIN db_times USING (time_id)

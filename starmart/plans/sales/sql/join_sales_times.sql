SELECT db_sales.*, calendar_year FROM db_sales JOIN db_times USING (time_id)

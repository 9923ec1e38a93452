SELECT db_sales.*, channel_desc FROM db_sales JOIN db_channels USING (channel_id)

SELECT count(*) AS row_count, max(time_id) AS high_watermark FROM db_sales

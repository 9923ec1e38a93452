SELECT channel_desc, sum(amount_sold) AS total_sold
FROM db_sales JOIN db_channels USING (channel_id)
GROUP BY ALL ORDER BY total_sold DESC NULLS LAST

SELECT channel_desc, sum(amount_sold) AS total_sold,
    dense_rank() OVER (ORDER BY sum(amount_sold) DESC NULLS LAST) AS channel_rank
FROM db_sales JOIN db_channels USING (channel_id)
GROUP BY channel_desc ORDER BY channel_rank

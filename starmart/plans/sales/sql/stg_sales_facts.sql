SELECT * EXCLUDE (promo_id, committed_at) FROM db_sales

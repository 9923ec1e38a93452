SELECT * EXCLUDE (supplier_id) FROM db_products

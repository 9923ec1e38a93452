SELECT * FROM db_sales

SELECT * FROM db_customers

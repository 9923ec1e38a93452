SELECT * EXCLUDE (cust_email, cust_phone) FROM db_customers

SELECT * EXCLUDE (fiscal_year) FROM db_times

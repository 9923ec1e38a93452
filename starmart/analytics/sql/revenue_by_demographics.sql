SELECT country_id, cust_gender, floor(cust_year_of_birth / 10)::BIGINT * 10 AS birth_decade,
    cust_income_level, count(DISTINCT c.cust_id) AS customers, count(DISTINCT s.cust_id) AS buyers,
    count(s.cust_id) AS sale_rows, coalesce(sum(amount_sold), 0) AS total_sold
FROM db_customers c LEFT JOIN db_sales s ON s.cust_id = c.cust_id
GROUP BY ALL

WITH used AS (
    SELECT cust_id, min(committed_at) AS first_referenced_at
    FROM db_sales WHERE cust_id IS NOT NULL GROUP BY cust_id
)
SELECT cust_id, cust_first_name, cust_last_name, country_id,
    db_customers.cust_id IS NULL AS is_inferred, first_referenced_at
FROM db_customers FULL JOIN used USING (cust_id)

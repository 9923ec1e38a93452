WITH first_run AS (
    SELECT * FROM db_sales WHERE committed_at <= TIMESTAMP '2024-07-01 06:00:00'
), second_run AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM db_sales
    WHERE committed_at > TIMESTAMP '2024-07-01 06:00:00'
        AND committed_at <= TIMESTAMP '2024-10-01 06:00:00'
        AND time_id > ALL (SELECT max(time_id) FROM first_run HAVING count(time_id) > 0)
)
SELECT * FROM second_run
UNION ALL
SELECT * FROM db_sales
WHERE committed_at > TIMESTAMP '2024-10-01 06:00:00'
    AND committed_at <= TIMESTAMP '2025-01-01 06:00:00'
    AND time_id > ALL (SELECT max(time_id) FROM second_run HAVING count(time_id) > 0)

WITH dates AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS number
    FROM lake_users GROUP BY snapshot_date
), counted AS (
    SELECT * FROM lake_users JOIN dates USING (snapshot_date) WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, snapshot_date
        ORDER BY first_name DESC, last_name DESC, age DESC, gender DESC,
            city DESC, state DESC, country DESC
    ) = 1
), islands AS (
    SELECT *,
        number - row_number() OVER (PARTITION BY user_id, city, state, country ORDER BY number) AS island
    FROM counted
), runs AS (
    SELECT user_id, city, state, country, min(snapshot_date) AS valid_from, max(number) AS last_number
    FROM islands GROUP BY user_id, city, state, country, island
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY valid_from) AS version,
    city, state, country, valid_from, snapshot_date AS valid_to, snapshot_date IS NULL AS is_current
FROM runs LEFT JOIN dates ON number = last_number + 1

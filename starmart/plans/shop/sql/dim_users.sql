WITH users AS (
    SELECT * FROM lake_users
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM lake_users)
)
SELECT user_id, first_name, last_name, age, gender, city, state, country FROM users

SELECT user_code AS id, user_name AS name_, company, age, gender, TIMESTAMP '2025-03-01' AS "Timestamp",
       row_number() OVER (ORDER BY user_code) AS Users_SK
FROM users_feed

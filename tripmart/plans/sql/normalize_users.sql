SELECT user_code AS id, user_name AS name_, company, age, gender FROM users_feed

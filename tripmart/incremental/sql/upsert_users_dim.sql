WITH latest AS (
    SELECT * FROM user_updates
    QUALIFY row_number() OVER (PARTITION BY user_code ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT user_code, user_name, company, age, gender FROM latest
    UNION ALL
    SELECT user_code, user_name, company, age, gender FROM users_feed ANTI JOIN latest USING (user_code)
)
SELECT m.user_code AS id, m.user_name AS name_, m.company, m.age, m.gender,
       row_number() OVER (ORDER BY u.user_code IS NULL, m.user_code) AS Users_SK,
       CASE WHEN u.user_code IS NULL THEN 'inserted'
            WHEN (m.user_name, m.company, m.age, m.gender) IS DISTINCT FROM (u.user_name, u.company, u.age, u.gender)
                THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged m LEFT JOIN users_feed u ON u.user_code = m.user_code

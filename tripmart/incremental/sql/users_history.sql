WITH records AS (
    SELECT user_code, company, user_name, gender, age, NULL::TIMESTAMP AS valid_from FROM users_feed
    UNION ALL
    SELECT user_code, company, user_name, gender, age, changed_at FROM user_updates
    QUALIFY row_number() OVER (PARTITION BY user_code, changed_at ORDER BY update_id DESC) = 1
),
versions AS (
    SELECT * FROM records
    QUALIFY (company, user_name, gender, age) IS DISTINCT FROM
            lag((company, user_name, gender, age)) OVER (PARTITION BY user_code ORDER BY valid_from NULLS FIRST)
)
SELECT user_code, row_number() OVER timeline::INT AS version_no, company, user_name, gender, age, valid_from,
       lead(valid_from) OVER timeline AS valid_to
FROM versions
WINDOW timeline AS (PARTITION BY user_code ORDER BY valid_from NULLS FIRST)

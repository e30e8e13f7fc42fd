WITH changes AS (
    SELECT * FROM user_updates
    QUALIFY row_number() OVER (PARTITION BY user_code, changed_at ORDER BY update_id DESC) = 1
)
SELECT if(c.update_id IS NULL, u.company, c.company) AS company, year(day)::INT AS flight_year,
       count(*) AS flights, coalesce(sum(price), 0)::DECIMAL(28,2) AS spend
FROM dated_flights f
ASOF LEFT JOIN changes c ON c.user_code = f.user_code AND c.changed_at <= f.day::TIMESTAMP
LEFT JOIN users_feed u ON u.user_code = f.user_code
WHERE f.user_code IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2

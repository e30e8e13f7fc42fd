SELECT owner_code AS user_code, owner_code IN (SELECT user_code FROM user_updates) AS is_loaded,
       count(*) AS flights, coalesce(sum(price), 0)::DECIMAL(28,2) AS spend
FROM dated_flights JOIN flown_trips USING (travel_code) ANTI JOIN known_owners USING (owner_code)
WHERE day IS NOT NULL AND owner_code IS NOT NULL
GROUP BY owner_code

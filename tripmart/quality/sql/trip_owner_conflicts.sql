SELECT travel_code, owner_code, count(DISTINCT user_code) AS claimants,
       count(*) FILTER (user_code IS DISTINCT FROM owner_code) AS moved_rows,
       coalesce(sum(amount) FILTER (user_code IS DISTINCT FROM owner_code), 0)::DECIMAL(28,2) AS moved_amount
FROM bookings JOIN trip_owners USING (travel_code)
WHERE user_code IS NOT NULL
GROUP BY travel_code, owner_code
HAVING claimants > 1

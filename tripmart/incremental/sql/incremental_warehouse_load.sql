WITH earlier AS (SELECT * EXCLUDE (user_name, company) FROM {travels_snap before cutoff} JOIN known_owners USING (Users_SK)),
later AS (SELECT * EXCLUDE (user_name, company) FROM {travels_snap} JOIN known_owners USING (Users_SK))
SELECT Travels_ID,
       CASE WHEN earlier.Users_SK IS NULL THEN 'inserted' WHEN later.Users_SK IS NULL THEN 'deleted' ELSE 'updated' END AS outcome,
       earlier.owner_code AS owner_before, later.owner_code AS owner_after,
       (earlier.Flights_cost + earlier.Hotels_cost)::DECIMAL(28,2) AS cost_before,
       (later.Flights_cost + later.Hotels_cost)::DECIMAL(28,2) AS cost_after,
       earlier.Flights_count + earlier.Hotels_count AS bookings_before,
       later.Flights_count + later.Hotels_count AS bookings_after
FROM earlier FULL JOIN later USING (Travels_ID)
WHERE Travels_ID NOT IN (SELECT Travels_ID FROM (FROM earlier INTERSECT FROM later))

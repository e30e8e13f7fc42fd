SELECT feed,
       CASE WHEN travel_code IS NULL THEN 'no_trip'
            WHEN Users_SK IS NULL THEN 'unknown_owner'
            WHEN feed = 'hotels' AND (hotel_name IS NULL OR place IS NULL) THEN 'no_hotel'
            WHEN day IS NULL THEN 'no_date'
            WHEN day NOT IN (SELECT day FROM calendar) THEN 'outside_calendar'
            WHEN travel_code NOT IN (SELECT travel_code FROM flown_trips WHERE start_date IS NOT NULL)
                THEN 'facts_only'
            ELSE 'in_snapshot' END AS outcome,
       count(*) AS row_count,
       coalesce(sum(if(feed = 'hotels', total, price)), 0)::DECIMAL(28,2) AS amount
FROM (SELECT 'flights' AS feed, * FROM dated_flights UNION ALL BY NAME SELECT 'hotels' AS feed, * FROM dated_stays)
LEFT JOIN trip_owners USING (travel_code)
LEFT JOIN known_owners USING (owner_code)
GROUP BY 1, 2

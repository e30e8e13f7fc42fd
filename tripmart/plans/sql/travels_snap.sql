SELECT travel_code AS Travels_ID, * EXCLUDE (travel_code, owner_code, first_day),
       TIMESTAMP '2025-03-01' AS "Timestamp"
FROM counted_trips

-- Without flights_id and Flights_SK, whose order is open.
SELECT travel_code AS travel_id, price, flight_hours AS time_, distance_km AS distance,
       Users_SK, o.Airport_SK AS Origin_SK, d.Airport_SK AS Destination_SK, Flight_type_SK, Agency_SK,
       strftime(day, '%Y%m%d')::INT AS departure_date, TIMESTAMP '2025-03-01' AS "Timestamp"
FROM counted_flights f
JOIN airport_keys o ON o.airport IS NOT DISTINCT FROM f.origin
JOIN airport_keys d ON d.airport IS NOT DISTINCT FROM f.destination
JOIN flight_type_keys t ON t.flight_type IS NOT DISTINCT FROM f.flight_type
JOIN agency_keys a ON a.agency IS NOT DISTINCT FROM f.agency

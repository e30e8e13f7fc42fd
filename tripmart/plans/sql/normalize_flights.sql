-- Without id, whose order is open.
SELECT travel_code AS travel_id, origin, destination, flight_type, agency, day AS departure_date,
       price, flight_hours AS time_, distance_km AS distance
FROM dated_flights

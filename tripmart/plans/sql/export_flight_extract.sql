SELECT travel_code AS travel_id, owner_code AS user_id, user_name AS name_, company, origin, destination,
       flight_type, agency, price, flight_hours AS time_, distance_km AS distance, day AS Full_date,
       year(day)::INT AS Year_, quarter(day)::INT AS Quarter_
FROM counted_flights

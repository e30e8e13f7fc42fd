SELECT travel_code AS Travels_ID, Users_SK,
       strftime(min(day), '%Y%m%d')::INT AS Start_Date_key,
       strftime(max(day), '%Y%m%d')::INT AS End_Date_key,
       count(hotel_id) AS Hotels_count,
       coalesce(sum(stay_days), 0)::BIGINT AS Hotels_days,
       coalesce(sum(total), 0)::DECIMAL(28,2) AS Hotels_cost,
       coalesce(sum(price) FILTER (hotel_id IS NULL), 0)::DECIMAL(28,2) AS Flights_cost,
       coalesce(sum(flight_hours), 0)::DECIMAL(28,2) AS Flights_time,
       coalesce(sum(distance_km), 0)::DECIMAL(28,2) AS Flights_distance,
       count(*) FILTER (hotel_id IS NULL) AS Flights_count,
       TIMESTAMP '2025-03-01' AS "Timestamp"
FROM (FROM counted_flights UNION ALL BY NAME FROM owned_stays)
GROUP BY travel_code, Users_SK

SELECT travel_code, min(day) AS start_date, max(day) AS end_date,
       count(*) FILTER (is_flight) AS flights_count,
       coalesce(sum(amount) FILTER (is_flight), 0)::DECIMAL(28,2) AS flights_cost,
       count(*) FILTER (NOT is_flight) AS hotels_count,
       coalesce(sum(amount) FILTER (NOT is_flight), 0)::DECIMAL(28,2) AS hotels_cost,
       CASE WHEN min(received_at) >= '2024-01-01' THEN 'inserted'
            WHEN max(received_at) < '2024-01-01' THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM bookings
WHERE travel_code IS NOT NULL
GROUP BY travel_code

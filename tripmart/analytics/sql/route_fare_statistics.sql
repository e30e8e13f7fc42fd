SELECT origin, destination, flight_type, count(*) AS flights, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price, median(price::DOUBLE) AS median_price,
       sum(price) FILTER (distance_km > 0)::DOUBLE / sum(distance_km) FILTER (distance_km > 0)::DOUBLE
           AS price_per_km
FROM flights_feed
WHERE origin IS NOT NULL AND destination IS NOT NULL AND price > 0
GROUP BY origin, destination, flight_type

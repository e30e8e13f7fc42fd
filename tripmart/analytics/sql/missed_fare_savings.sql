SELECT company, count(*) AS flights, count(*) FILTER (price > best) AS dearer_flights,
       sum(price)::DECIMAL(28,2) AS spend, sum(price - best)::DECIMAL(28,2) AS savings
FROM (SELECT user_code, price,
             min(price) OVER (PARTITION BY origin, destination, flight_type ORDER BY day
                              RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 3 DAY FOLLOWING) AS best
      FROM dated_flights
      WHERE origin IS NOT NULL AND destination IS NOT NULL AND flight_type IS NOT NULL
        AND price > 0 AND day IS NOT NULL)
LEFT JOIN users_feed USING (user_code)
GROUP BY company

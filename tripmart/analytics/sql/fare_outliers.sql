SELECT travel_code, origin, destination, flight_type, agency, date_text, price, median_price
FROM flights_feed
JOIN (SELECT origin, destination, flight_type,
             ((prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) * 0.5)::DECIMAL(19,3) AS median_price
      FROM (SELECT origin, destination, flight_type, list(price::DECIMAL(28,2) ORDER BY price) AS prices
            FROM flights_feed WHERE price > 0 GROUP BY ALL))
USING (origin, destination, flight_type)
WHERE price > 0 AND (price > 2 * median_price OR price < 0.5 * median_price)

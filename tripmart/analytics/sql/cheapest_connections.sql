WITH RECURSIVE routes AS (
    SELECT origin, destination, min(price)::DECIMAL(28,2) AS fare
    FROM flights_feed
    WHERE origin <> destination AND price > 0
    GROUP BY ALL
),
cheapest(origin, destination, total_fare, legs) USING KEY (origin, destination) AS (
    SELECT origin, destination, fare, 1 FROM routes
    UNION ALL
    SELECT c.origin, r.destination, min(c.total_fare + r.fare), min_by(c.legs + 1, (c.total_fare + r.fare, c.legs))
    FROM cheapest c
    JOIN routes r ON r.origin = c.destination AND r.destination <> c.origin
    LEFT JOIN recurring.cheapest best ON best.origin = c.origin AND best.destination = r.destination
    WHERE best.legs IS NULL OR (c.total_fare + r.fare, c.legs + 1) < (best.total_fare, best.legs)
    GROUP BY c.origin, r.destination
),
shortest(origin, destination, fewest_legs) USING KEY (origin, destination) AS (
    SELECT origin, destination, 1 FROM routes
    UNION ALL
    SELECT DISTINCT s.origin, r.destination, s.fewest_legs + 1
    FROM shortest s
    JOIN routes r ON r.origin = s.destination AND r.destination <> s.origin
    ANTI JOIN recurring.shortest seen ON seen.origin = s.origin AND seen.destination = r.destination
)
SELECT * FROM cheapest JOIN shortest USING (origin, destination)

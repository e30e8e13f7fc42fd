WITH stops AS (
    SELECT travel_code, day, airport
    FROM (SELECT travel_code, day, origin AS airport, -1 AS move FROM trip_legs
          UNION ALL SELECT travel_code, day, destination, 1 FROM trip_legs)
    GROUP BY ALL
    HAVING sum(move) > 0
)
SELECT airport, count(*) AS visits, count(DISTINCT s.travel_code) AS trips, sum(l.day - s.day)::BIGINT AS nights
FROM stops s ASOF JOIN trip_legs l ON l.travel_code = s.travel_code AND l.day > s.day
GROUP BY airport

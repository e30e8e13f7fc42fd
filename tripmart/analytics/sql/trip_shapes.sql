WITH balances AS (
    SELECT travel_code, airport, sum(move) AS balance, count(*) FILTER (move = 1) AS departures
    FROM (SELECT travel_code, origin AS airport, 1 AS move FROM trip_legs
          UNION ALL SELECT travel_code, destination, -1 FROM trip_legs)
    GROUP BY ALL
)
SELECT travel_code, sum(departures)::BIGINT AS legs, count(*) AS airports,
       CASE WHEN bool_and(balance = 0) THEN 'round'
            WHEN list(balance ORDER BY balance) FILTER (balance <> 0) = [-1, 1] THEN 'one_way'
            ELSE 'broken' END AS shape,
       CASE WHEN shape = 'one_way' THEN min(airport) FILTER (balance = 1) END AS start_airport,
       CASE WHEN shape = 'one_way' THEN min(airport) FILTER (balance = -1) END AS end_airport
FROM balances
GROUP BY travel_code

SELECT *, flights / sum(flights) OVER pair AS flight_share, rank() OVER (pair ORDER BY flights DESC)::INT AS ranking
FROM (SELECT least(origin, destination) AS city_a, greatest(origin, destination) AS city_b,
             year(day)::INT AS flight_year, agency, count(*) AS flights
      FROM dated_flights
      WHERE day IS NOT NULL AND agency IS NOT NULL AND origin <> destination
      GROUP BY ALL)
WINDOW pair AS (PARTITION BY city_a, city_b, flight_year)

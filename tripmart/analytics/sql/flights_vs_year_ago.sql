WITH daily AS (SELECT destination, day, count(*) AS arrivals FROM dated_flights GROUP BY ALL),
grid AS (
    SELECT destination, day AS flight_date,
           if(strftime(day, '%m%d') = '0229', make_date(year(day) - 1, 3, 1), (day - INTERVAL 1 YEAR)::DATE)
               AS same_day_year_ago
    FROM calendar, (SELECT DISTINCT destination FROM flights_feed)
)
SELECT g.*, coalesce(own.arrivals, 0) AS flights, coalesce(past.arrivals, 0) AS flights_year_ago
FROM grid g
LEFT JOIN daily own ON own.destination = g.destination AND own.day = g.flight_date
LEFT JOIN daily past ON past.destination = g.destination AND past.day = g.same_day_year_ago
WHERE own.arrivals > 0 OR past.arrivals > 0

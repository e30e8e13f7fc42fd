SELECT destination, count(*) AS trips, count(h.place) AS trips_with_hotel, count(h.place) / count(*) AS attach_rate
FROM (SELECT DISTINCT travel_code, destination FROM flights_feed) f
LEFT JOIN (SELECT DISTINCT travel_code, place FROM hotels_feed) h
       ON h.travel_code = f.travel_code AND h.place = f.destination
WHERE f.travel_code IS NOT NULL AND destination IS NOT NULL
GROUP BY destination

WITH flown AS (SELECT travel_code, destination, day FROM dated_flights WHERE day IS NOT NULL)
SELECT travel_code, hotel_name, place, day AS check_in, total,
       CASE WHEN NOT EXISTS (FROM flown f WHERE f.travel_code = s.travel_code) THEN 'no_flights'
            WHEN NOT EXISTS (FROM flown f WHERE f.travel_code = s.travel_code AND f.destination = s.place)
                THEN 'no_arrival'
            ELSE 'arrives_later' END AS reason
FROM dated_stays s
WHERE travel_code IS NOT NULL AND place IS NOT NULL AND day IS NOT NULL
  AND NOT EXISTS (FROM flown f WHERE f.travel_code = s.travel_code AND f.destination = s.place AND f.day <= s.day)

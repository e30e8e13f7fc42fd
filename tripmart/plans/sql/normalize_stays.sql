-- Without id, whose order is open.
SELECT hotel_id, travel_code AS travel_id, day AS check_in, stay_days AS days_, price, total
FROM dated_stays LEFT JOIN hotel_ids USING (hotel_name, place)

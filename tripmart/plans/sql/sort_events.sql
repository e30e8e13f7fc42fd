SELECT row_number() OVER (ORDER BY date_key NULLS LAST, travel_id NULLS LAST, kind) AS event_no, *
FROM (SELECT travel_code AS travel_id, if(is_flight, 'flight', 'stay') AS kind,
             strftime(day, '%Y%m%d')::INT AS date_key
      FROM bookings)

SELECT if(is_flight, 'Flights_facts', 'Stays_facts') AS table_name, strftime(day, '%Y%m')::INT AS Yearmo,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
FROM counted_bookings
GROUP BY ALL

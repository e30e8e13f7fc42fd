SELECT 'top_client_flights' AS question, company AS answer, flight_spend AS measure
FROM client_ranks WHERE flight_rank = 1
UNION ALL SELECT 'top_client_hotels', company, hotel_spend FROM client_ranks WHERE hotel_rank = 1
UNION ALL SELECT 'top_destination', airport, flights FROM destination_ranks WHERE ranking = 1
UNION ALL SELECT 'peak_quarter', Year_ || '-Q' || Quarter_, trips FROM quarter_ranks WHERE ranking = 1
UNION ALL SELECT 'top_hotel', name_ || ', ' || Place, stays FROM hotel_ranks WHERE ranking = 1
UNION ALL SELECT 'top_traveller', id::VARCHAR, trips FROM traveller_ranks WHERE ranking <= 10

SELECT 'Time_dim' AS table_name, count(*) AS row_count, NULL::DECIMAL(28,2) AS amount FROM calendar
UNION ALL SELECT 'Hotels_dim', count(*), NULL FROM hotel_ids
UNION ALL SELECT 'Users_dim', count(*), NULL FROM users_feed
UNION ALL SELECT 'Airports_dim', count(*), NULL FROM airport_keys
UNION ALL SELECT 'Flight_type_dim', count(*), NULL FROM flight_type_keys
UNION ALL SELECT 'Agency_dim', count(*), NULL FROM agency_keys
UNION ALL SELECT 'Stays_facts', count(*), coalesce(sum(total), 0)::DECIMAL(28,2) FROM counted_stays
UNION ALL SELECT 'Flights_facts', count(*), coalesce(sum(price), 0)::DECIMAL(28,2) FROM counted_flights
UNION ALL
SELECT 'Travels_snap', count(*), coalesce(sum(Hotels_cost + Flights_cost), 0)::DECIMAL(28,2) FROM counted_trips

SELECT 'USERS' AS table_name, count(*) AS row_count, NULL::DECIMAL(28,2) AS amount FROM users_feed
UNION ALL SELECT 'HOTELS', count(*), NULL FROM hotel_ids
UNION ALL SELECT 'TRAVELS', count(*), NULL FROM trip_owners
UNION ALL SELECT 'FLIGHTS', count(*), coalesce(sum(price), 0)::DECIMAL(28,2) FROM flights_feed
UNION ALL SELECT 'HOTELS_STAYS', count(*), coalesce(sum(total), 0)::DECIMAL(28,2) FROM hotels_feed

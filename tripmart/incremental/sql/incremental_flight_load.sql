SELECT strftime(day, '%Y%m')::INT AS yearmo, count(*) AS flights, coalesce(sum(price), 0)::DECIMAL(28,2) AS spend,
       count(*) FILTER (first_received::DATE > last_day(day)) AS late_flights
FROM (SELECT * EXCLUDE (received_at), min(received_at) AS first_received FROM dated_flights GROUP BY ALL)
WHERE day IS NOT NULL
GROUP BY yearmo

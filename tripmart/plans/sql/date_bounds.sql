SELECT 'flights' AS feed, min(day) AS first_date, max(day) AS last_date FROM dated_flights
UNION ALL
SELECT 'hotels', min(day), max(day) FROM dated_stays

SELECT day AS full_date, count(owner_code) AS open_trips, count(DISTINCT owner_code) AS travellers_away
FROM calendar LEFT JOIN flown_trips ON day BETWEEN start_date AND end_date
GROUP BY day

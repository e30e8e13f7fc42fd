-- Without stays_id and Stays_SK, whose order is open.
SELECT travel_code AS travels_id, stay_days AS days_, price, total, Users_SK, hotel_id AS hotel_SK,
       strftime(day, '%Y%m%d')::INT AS check_in, TIMESTAMP '2025-03-01' AS "Timestamp"
FROM counted_stays

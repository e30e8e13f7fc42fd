SELECT flight_type, TIMESTAMP '2025-03-01' AS "Timestamp", Flight_type_SK FROM flight_type_keys

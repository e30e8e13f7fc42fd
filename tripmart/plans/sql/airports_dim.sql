SELECT airport, TIMESTAMP '2025-03-01' AS "Timestamp", Airport_SK FROM airport_keys

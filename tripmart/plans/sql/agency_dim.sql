SELECT agency, TIMESTAMP '2025-03-01' AS "Timestamp", Agency_SK FROM agency_keys

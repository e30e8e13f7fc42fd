SELECT hotel_id AS hotels_id, hotel_name AS name_, place AS Place, TIMESTAMP '2025-03-01' AS "Timestamp",
       hotel_id AS Hotels_SK
FROM hotel_ids

SELECT hotel_id AS id, hotel_name AS name_, place FROM hotel_ids

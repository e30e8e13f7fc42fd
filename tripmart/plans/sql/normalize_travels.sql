SELECT travel_code AS id, owner_code AS user_id FROM trip_owners

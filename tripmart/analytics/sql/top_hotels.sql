SELECT * FROM hotel_ranks WHERE ranking <= 10

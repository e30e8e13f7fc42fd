SELECT * FROM destination_ranks WHERE ranking <= 10

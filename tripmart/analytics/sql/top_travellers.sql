SELECT * FROM traveller_ranks WHERE ranking <= 10

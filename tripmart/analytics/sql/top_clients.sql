SELECT * FROM client_ranks

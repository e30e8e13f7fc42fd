SELECT Place, name_, stays FROM hotel_ranks QUALIFY ranking = min(ranking) OVER (PARTITION BY Place)

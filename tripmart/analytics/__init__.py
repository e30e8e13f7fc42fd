"""Reports on clients, fares, demand, hotels, trips, travellers and the route network."""

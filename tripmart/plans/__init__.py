"""ETL plans that load the three feeds into the normalized store and then the star schema."""

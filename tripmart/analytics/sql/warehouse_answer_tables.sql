SELECT 'top_clients' AS report, company AS subject, NULL::VARCHAR AS detail, flight_spend AS measure,
       hotel_spend AS second_measure, flight_rank AS ranking, hotel_rank AS second_ranking
FROM {top_clients}
UNION ALL SELECT 'top_destinations', airport, NULL, flights, NULL, ranking, NULL FROM {top_destinations}
UNION ALL SELECT 'trips_by_quarter', Year_::VARCHAR, Quarter_::VARCHAR, trips, NULL, NULL, NULL FROM {trips_by_quarter}
UNION ALL SELECT 'peak_quarter', Year_::VARCHAR, Quarter_::VARCHAR, trips, NULL, NULL, NULL FROM {peak_quarter}
UNION ALL SELECT 'yearly_trip_trend', Year_::VARCHAR, NULL, trips, trips_change, NULL, NULL FROM {yearly_trip_trend}
UNION ALL SELECT 'top_hotel_per_city', Place, name_, stays, NULL, NULL, NULL FROM {top_hotel_per_city}
UNION ALL SELECT 'top_hotels', Place, name_, stays, NULL, ranking, NULL FROM {top_hotels}
UNION ALL SELECT 'top_travellers', id::VARCHAR, name_, trips, NULL, ranking, NULL FROM {top_travellers}

SELECT Year_, trips, trips - lag(trips) OVER (ORDER BY Year_) AS trips_change
FROM (SELECT year(first_day)::INT AS Year_, count(*) AS trips FROM counted_trips GROUP BY ALL)

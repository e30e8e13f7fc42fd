SELECT CASE grouping(company, Year_, Quarter_)
           WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' WHEN 3 THEN 'company' ELSE 'total' END AS grain,
       company, Year_, Quarter_,
       coalesce(sum(amount) FILTER (is_flight), 0)::DECIMAL(28,2) AS flight_spend,
       coalesce(sum(amount) FILTER (NOT is_flight), 0)::DECIMAL(28,2) AS hotel_spend,
       count(DISTINCT travel_code) AS trips,
       count(DISTINCT owner_code) AS travellers
FROM (SELECT *, year(day)::INT AS Year_, quarter(day)::INT AS Quarter_ FROM counted_bookings)
GROUP BY ROLLUP (company, Year_, Quarter_)
HAVING count(*) > 0

SELECT origin, destination, count(*) AS flights
FROM flights_feed
WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination
QUALIFY count(*) >= 0.005 * sum(count(*)) OVER ()

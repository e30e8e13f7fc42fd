WITH RECURSIVE routes AS (
    SELECT origin, destination, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
    FROM flights_feed
    WHERE origin <> destination
    GROUP BY origin, destination
),
airports AS (
    SELECT airport, count(*) OVER () AS n, airport NOT IN (SELECT origin FROM routes) AS is_dead_end
    FROM (SELECT origin AS airport FROM routes UNION SELECT destination FROM routes)
),
scores(iteration, airport, score) AS (
    SELECT 0, airport, 1 / n FROM airports
    UNION ALL
    SELECT iteration + 1, airport,
           0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + sum(if(is_dead_end, score, 0)) OVER () / n)
    FROM scores
    JOIN airports USING (airport)
    LEFT JOIN (SELECT destination AS airport, sum(score * share) AS received
               FROM scores JOIN routes ON origin = airport
               GROUP BY destination) USING (airport)
    WHERE iteration < 20
)
SELECT airport, score FROM scores WHERE iteration = 20

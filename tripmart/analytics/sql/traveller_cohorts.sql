WITH firsts AS (
    SELECT user_code, min(day) AS first_day, strftime(first_day, '%Y%m')::INT AS cohort
    FROM dated_flights
    WHERE user_code IS NOT NULL AND day IS NOT NULL
    GROUP BY user_code
)
SELECT cohort, ((year(day) - year(first_day)) * 12 + month(day) - month(first_day))::INT AS months_since,
       count(DISTINCT user_code) AS travellers, count(DISTINCT user_code) / any_value(size) AS retention
FROM dated_flights
JOIN firsts USING (user_code)
JOIN (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort) USING (cohort)
WHERE day IS NOT NULL
GROUP BY cohort, months_since

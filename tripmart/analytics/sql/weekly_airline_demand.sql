WITH used AS (
    SELECT agency, day, date_trunc('week', day)::DATE AS week_begin_date
    FROM dated_flights
    WHERE agency IS NOT NULL AND day IS NOT NULL
),
weeks AS (
    SELECT unnest(generate_series(min(week_begin_date), max(week_begin_date), INTERVAL 7 DAY))::DATE
               AS week_begin_date
    FROM used
)
SELECT agency, week_begin_date, count(day) AS flights, count(*) FILTER (isodow(day) > 5) AS weekend_flights,
       avg(count(day)) OVER (PARTITION BY agency ORDER BY week_begin_date ROWS 3 PRECEDING) AS moving_average
FROM (SELECT * FROM weeks, (SELECT DISTINCT agency FROM used))
LEFT JOIN used USING (agency, week_begin_date)
GROUP BY agency, week_begin_date

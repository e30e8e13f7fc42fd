SELECT *, flights / sum(flights) OVER (PARTITION BY gender, age_band) AS flight_share
FROM (SELECT gender, CASE WHEN age BETWEEN 1 AND 120 THEN age // 10 * 10 END AS age_band, flight_type,
             count(*) AS flights, coalesce(sum(price), 0)::DECIMAL(28,2) AS spend
      FROM flights_feed JOIN users_feed USING (user_code)
      GROUP BY ALL)

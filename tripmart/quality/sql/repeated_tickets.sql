SELECT *, (coalesce(price, 0) * (copies - 1))::DECIMAL(28,2) AS excess_amount
FROM (SELECT * EXCLUDE (received_at), count(*) AS copies, min(received_at) AS first_received,
             max(received_at) AS last_received
      FROM flights_feed
      GROUP BY ALL)
WHERE copies > 1

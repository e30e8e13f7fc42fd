SELECT row_number() OVER (ORDER BY is_new, name_, place) AS id, *
FROM (SELECT hotel_name AS name_, place, min(received_at) >= '2024-01-01' AS is_new,
             count(*) FILTER (received_at >= '2024-01-01') AS new_stays
      FROM hotels_feed
      WHERE hotel_name IS NOT NULL AND place IS NOT NULL
      GROUP BY hotel_name, place)

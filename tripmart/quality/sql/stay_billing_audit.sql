SELECT hotel_name, place, count(*) AS checked_stays, count(*) FILTER (difference <> 0) AS wrong_stays,
       sum(greatest(difference, 0))::DECIMAL(38,2) AS overbilled,
       sum(greatest(-difference, 0))::DECIMAL(38,2) AS underbilled
FROM (SELECT hotel_name, place, total - stay_days * price::DECIMAL(28,2) AS difference FROM hotels_feed)
WHERE hotel_name IS NOT NULL AND place IS NOT NULL AND difference IS NOT NULL
GROUP BY hotel_name, place
HAVING wrong_stays > 0

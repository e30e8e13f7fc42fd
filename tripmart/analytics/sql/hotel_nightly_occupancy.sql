WITH nights AS (
    SELECT hotel_name, place, price, day + unnest(range(stay_days))::INT AS night
    FROM dated_stays
    WHERE hotel_name IS NOT NULL AND place IS NOT NULL AND day IS NOT NULL AND stay_days BETWEEN 1 AND 365
)
SELECT hotel_name, place, strftime(night, '%Y%m')::INT AS yearmo, sum(rooms)::BIGINT AS room_nights,
       coalesce(sum(takings), 0)::DECIMAL(28,2) AS revenue, max(rooms) AS peak_rooms,
       first(night ORDER BY rooms DESC, night) AS peak_night
FROM (SELECT hotel_name, place, night, count(*) AS rooms, sum(price) AS takings FROM nights GROUP BY ALL)
GROUP BY hotel_name, place, yearmo

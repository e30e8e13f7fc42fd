WITH
-- Every feed row, with its day if the date text is valid.
dated_flights AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}') AND date_text NOT LIKE '%/0000'
                THEN try_strptime(date_text, '%m/%d/%Y')::DATE END AS day
    FROM flights_feed
),
dated_stays AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}') AND date_text NOT LIKE '%/0000'
                THEN try_strptime(date_text, '%m/%d/%Y')::DATE END AS day
    FROM hotels_feed
),
bookings AS (
    SELECT travel_code, user_code, true AS is_flight, day, price AS amount, received_at FROM dated_flights
    UNION ALL
    SELECT travel_code, user_code, false, day, total, received_at FROM dated_stays
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated_flights
),
-- A trip belongs to the lowest traveller on its flights or, without flights, on its stays.
flown_trips AS (
    SELECT travel_code, min(user_code) AS owner_code, min(day) AS start_date, max(day) AS end_date
    FROM dated_flights
    WHERE travel_code IS NOT NULL
    GROUP BY travel_code
),
trip_owners AS (
    SELECT travel_code, owner_code FROM flown_trips
    UNION ALL
    SELECT travel_code, min(user_code)
    FROM hotels_feed ANTI JOIN flown_trips USING (travel_code)
    WHERE travel_code IS NOT NULL
    GROUP BY travel_code
),
known_owners AS (
    SELECT user_code AS owner_code, user_name, company, row_number() OVER (ORDER BY user_code) AS Users_SK
    FROM users_feed
),
hotel_ids AS (
    SELECT row_number() OVER (ORDER BY hotel_name, place) AS hotel_id, hotel_name, place
    FROM (SELECT DISTINCT hotel_name, place FROM hotels_feed)
    WHERE hotel_name IS NOT NULL AND place IS NOT NULL
),
airport_keys AS (
    SELECT airport, row_number() OVER (ORDER BY airport NULLS LAST) AS Airport_SK
    FROM (SELECT origin AS airport FROM flights_feed UNION SELECT destination FROM flights_feed)
),
flight_type_keys AS (
    SELECT flight_type, row_number() OVER (ORDER BY flight_type NULLS LAST) AS Flight_type_SK
    FROM (SELECT DISTINCT flight_type FROM flights_feed)
),
agency_keys AS (
    SELECT agency, row_number() OVER (ORDER BY agency NULLS LAST) AS Agency_SK
    FROM (SELECT DISTINCT agency FROM flights_feed)
),
-- The rows that become facts.
counted_flights AS (
    SELECT *
    FROM dated_flights JOIN flown_trips USING (travel_code) JOIN known_owners USING (owner_code)
    WHERE day IS NOT NULL
),
owned_stays AS (
    SELECT *
    FROM dated_stays
    JOIN hotel_ids USING (hotel_name, place)
    JOIN trip_owners USING (travel_code)
    JOIN known_owners USING (owner_code)
    WHERE day IS NOT NULL
),
counted_stays AS (
    SELECT * FROM owned_stays SEMI JOIN calendar USING (day)
),
counted_bookings AS (
    SELECT *, true AS is_flight, price AS amount FROM counted_flights
    UNION ALL BY NAME
    SELECT *, false AS is_flight, total AS amount FROM counted_stays
),
counted_trips AS (
    SELECT travel_code, owner_code, Users_SK, min(day) AS first_day,
           strftime(min(day), '%Y%m%d')::INT AS Start_Date_key,
           strftime(max(day), '%Y%m%d')::INT AS End_Date_key,
           count(*) FILTER (NOT is_flight) AS Hotels_count,
           coalesce(sum(stay_days), 0)::BIGINT AS Hotels_days,
           coalesce(sum(total), 0)::DECIMAL(28,2) AS Hotels_cost,
           coalesce(sum(price) FILTER (is_flight), 0)::DECIMAL(28,2) AS Flights_cost,
           coalesce(sum(flight_hours), 0)::DECIMAL(28,2) AS Flights_time,
           coalesce(sum(distance_km), 0)::DECIMAL(28,2) AS Flights_distance,
           count(*) FILTER (is_flight) AS Flights_count
    FROM counted_bookings
    GROUP BY travel_code, owner_code, Users_SK
    HAVING bool_or(is_flight)
),
-- The figures behind the five business questions.
client_ranks AS (
    SELECT company,
           coalesce(sum(amount) FILTER (is_flight), 0)::DECIMAL(28,2) AS flight_spend,
           coalesce(sum(amount) FILTER (NOT is_flight), 0)::DECIMAL(28,2) AS hotel_spend,
           rank() OVER (ORDER BY flight_spend DESC)::INT AS flight_rank,
           rank() OVER (ORDER BY hotel_spend DESC)::INT AS hotel_rank
    FROM counted_bookings
    GROUP BY company
),
destination_ranks AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, destination)::INT AS ranking,
           destination AS airport, count(*) AS flights
    FROM counted_flights
    WHERE destination IS NOT NULL
    GROUP BY destination
),
quarter_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY Year_ ORDER BY trips DESC, Quarter_) AS ranking
    FROM (SELECT year(first_day)::INT AS Year_, quarter(first_day)::INT AS Quarter_, count(*) AS trips
          FROM counted_trips GROUP BY ALL)
),
hotel_ranks AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, hotel_name, place)::INT AS ranking,
           place AS Place, hotel_name AS name_, count(*) AS stays
    FROM counted_stays
    GROUP BY place, hotel_name
),
traveller_ranks AS (
    SELECT row_number() OVER (ORDER BY count(DISTINCT travel_code) DESC, owner_code)::INT AS ranking,
           owner_code AS id, company, user_name AS name_, count(DISTINCT travel_code) AS trips
    FROM counted_flights
    GROUP BY owner_code, company, user_name
),
trip_legs AS (
    SELECT DISTINCT travel_code, day, origin, destination
    FROM dated_flights
    WHERE travel_code IS NOT NULL AND day IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
),
-- Non-empty lines of the feed files with their unquoted fields; null where quoting is broken.
split_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^;"]*);)+')
                THEN [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                      FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;"]*);', 1)]
           END AS fields
    FROM feed_lines
    WHERE line_text <> ''
),
good_headers AS (
    SELECT file_id, file_name, fields AS names
    FROM split_lines
    WHERE line_no = 1 AND list_sort(fields) = list_sort(string_split(CASE file_name
        WHEN 'users.csv' THEN 'code;company;name;gender;age'
        WHEN 'hotels.csv' THEN 'travelCode;userCode;name;place;days;price;total;date'
        WHEN 'flights.csv' THEN 'travelCode;userCode;from;to;flightType;price;time;distance;agency;date'
    END, ';'))
),
line_cells AS (
    SELECT file_id, line_no, name, CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN cell END AS cell
    FROM (SELECT file_id, line_no, unnest(names) AS name, unnest(fields) AS cell
          FROM split_lines JOIN good_headers USING (file_id, file_name)
          WHERE line_no > 1 AND len(fields) = len(names))
),
line_records AS (
    SELECT file_id, line_no, map(list(name), list(cell)) AS record,
           bool_and(cell IS NULL OR CASE
               WHEN name IN ('code', 'travelCode', 'userCode')
                   THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
               WHEN name IN ('age', 'days')
                   THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS INT) IS NOT NULL
               WHEN name IN ('price', 'total', 'time', 'distance')
                   THEN regexp_full_match(cell, '-?0*\d{1,16}(\.\d{1,2})?')
               ELSE true END) AS has_sound_numbers
    FROM line_cells
    GROUP BY file_id, line_no
),
checked_lines AS (
    SELECT file_id, file_name, line_no, line_text, record,
           CASE WHEN names IS NULL THEN 'bad_header'
                WHEN record IS NULL THEN 'bad_layout'
                WHEN NOT has_sound_numbers THEN 'bad_number' END AS reason
    FROM split_lines
    LEFT JOIN good_headers USING (file_id, file_name)
    LEFT JOIN line_records USING (file_id, line_no)
    WHERE names IS NULL OR line_no > 1
)

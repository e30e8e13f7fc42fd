WITH RECURSIVE seats AS (
    SELECT DISTINCT user_code, company, origin, destination, agency, day
    FROM dated_flights JOIN users_feed USING (user_code)
),
links AS (
    SELECT DISTINCT a.user_code, b.user_code AS colleague
    FROM seats a JOIN seats b USING (company, origin, destination, agency, day)
),
labels(user_code, group_code) USING KEY (user_code) AS (
    SELECT user_code, user_code FROM users_feed
    UNION ALL
    SELECT colleague, min(passed.group_code)
    FROM labels passed
    JOIN links USING (user_code)
    JOIN recurring.labels held ON held.user_code = colleague
    WHERE passed.group_code < held.group_code
    GROUP BY colleague
)
SELECT user_code, group_code, count(*) OVER (PARTITION BY group_code) AS group_size FROM labels

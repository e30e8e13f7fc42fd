-- DuckDB's levenshtein counts bytes, so one edit is spelled out: the names are equal once the
-- longer one, or both if they are equally long, lose the code point at some position.
WITH people AS (SELECT user_code, company, age, trim(lower(user_name), ' ') AS name FROM users_feed)
SELECT a.user_code, min(b.user_code) AS same_as, count(*) AS earlier_matches
FROM people a JOIN people b ON a.company = b.company AND a.age = b.age AND b.user_code < a.user_code
WHERE a.name = b.name
   OR abs(length(a.name) - length(b.name)) <= 1 AND list_bool_or([
          left(a.name, i) || substr(a.name, i + if(length(a.name) >= length(b.name), 2, 1))
          = left(b.name, i) || substr(b.name, i + if(length(b.name) >= length(a.name), 2, 1))
          FOR i IN range(greatest(length(a.name), length(b.name)))])
GROUP BY a.user_code

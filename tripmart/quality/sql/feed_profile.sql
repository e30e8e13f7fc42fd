WITH cells AS (
    SELECT 'users_feed' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM users_feed) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'flights_feed', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flights_feed) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'hotels_feed', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hotels_feed) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell)) FILTER (data_type = 'VARCHAR')::INT AS max_length
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('users_feed', 'flights_feed', 'hotels_feed')
GROUP BY table_name, column_name

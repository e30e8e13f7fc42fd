WITH headers AS (
    SELECT file_id, len(fields) AS width, unnest(fields) AS column_name,
           generate_subscripts(fields, 1)::INT AS column_no
    FROM split_lines
    WHERE line_no = 1
),
cells AS (
    SELECT h.*, l.fields[column_no] AS cell, cell IN ('', 'NA', 'N/A', 'NULL', 'NaN') AS is_missing
    FROM headers h
    LEFT JOIN split_lines l ON l.file_id = h.file_id AND l.line_no > 1 AND len(l.fields) = h.width
)
SELECT file_id, column_no, column_name,
       CASE WHEN count(*) FILTER (NOT is_missing) = 0 THEN 'empty'
            WHEN bool_and(is_missing OR regexp_full_match(cell, '-?\d+')) THEN 'integer'
            WHEN bool_and(is_missing OR regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type,
       count(*) FILTER (NOT is_missing) AS value_count,
       count(*) FILTER (is_missing) AS null_count
FROM cells
GROUP BY file_id, column_no, column_name

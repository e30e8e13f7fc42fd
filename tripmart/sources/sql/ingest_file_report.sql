SELECT file_id, file_name, count(line_no) - count(reason) AS accepted, count(reason) AS rejected
FROM (SELECT DISTINCT file_id, file_name FROM split_lines) LEFT JOIN checked_lines USING (file_id, file_name)
GROUP BY file_id, file_name

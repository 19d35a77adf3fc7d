SELECT file_name, line_no, comma IS NOT NULL AS accepted,
       left(line_text, comma - 1) AS record_key, substr(line_text, comma + 1) AS record_value
FROM (SELECT *, nullif(strpos(line_text, ','), 0) AS comma FROM console_lines)

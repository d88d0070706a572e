SELECT c.path, c.line_no, c.value
FROM log_file_lines c JOIN log_file_lines p ON c.path = p.path AND c.line_no = p.line_no + 1
WHERE length(c.value) > 0 AND c.value = p.value

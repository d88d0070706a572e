-- Log lines of .log files with the grammar's fields, UTC timestamp and hour.
log_file_lines AS (
  SELECT path, line_no, value FROM log_lines WHERE path LIKE '%.log'
),
log_fields AS (
  SELECT path, line_no, value,
    regexp_matches(value, '(\d{2}/\d{2}/\d{2})\s(\d{2}:\d{2}:\d{2})\s([A-Z]+)\s([^\s]+)\s(.*)') AS matched,
    regexp_extract(value, '(?s)(\d{2}/\d{2}/\d{2})\s(\d{2}:\d{2}:\d{2})\s([A-Z]+)\s([^\s]+)\s(.*)', 1) AS log_date,
    regexp_extract(value, '(?s)(\d{2}/\d{2}/\d{2})\s(\d{2}:\d{2}:\d{2})\s([A-Z]+)\s([^\s]+)\s(.*)', 2) AS log_time,
    regexp_extract(value, '(?s)(\d{2}/\d{2}/\d{2})\s(\d{2}:\d{2}:\d{2})\s([A-Z]+)\s([^\s]+)\s(.*)', 3) AS level,
    regexp_extract(value, '(?s)(\d{2}/\d{2}/\d{2})\s(\d{2}:\d{2}:\d{2})\s([A-Z]+)\s([^\s]+)\s(.*)', 4) AS component,
    regexp_extract(value, '(?s)(\d{2}/\d{2}/\d{2})\s(\d{2}:\d{2}:\d{2})\s([A-Z]+)\s([^\s]+)\s(.*)', 5) AS content
  FROM log_file_lines
),
parsed_lines AS (
  SELECT path, line_no, log_date, log_time, level, component, content,
    CAST(try_strptime('20' || log_date || ' ' || log_time, '%Y/%m/%d %H:%M:%S') AS TIMESTAMP) AS ts
  FROM log_fields WHERE matched
),
parsed_logs AS (
  SELECT *, CAST(hour(ts) AS INTEGER) AS hour FROM parsed_lines
)

SELECT raw_value, CASE lower(regexp_replace(raw_value, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS billable
FROM (SELECT DISTINCT billable AS raw_value FROM time_entry_rows)

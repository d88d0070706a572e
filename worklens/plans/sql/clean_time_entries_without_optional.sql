-- Sheets without Note and Billable: cleaned per file over the six remaining columns.
SELECT client, project, name, task, date, hours FROM (
  SELECT DISTINCT export_file, client, project, name, task, date, hours FROM (
    SELECT export_file,
      CASE WHEN regexp_replace(client, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(client, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS client, CASE WHEN regexp_replace(project, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(project, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS project, CASE WHEN regexp_replace(name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS name, CASE WHEN regexp_replace(task, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(task, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS task,
      CASE WHEN regexp_full_match(date, '(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?') THEN CAST(try_strptime(regexp_extract(date, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 1) || '-' || lpad(regexp_extract(date, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(date, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 3), 2, '0'), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(date, '(\d{1,2})/(\d{1,2})/(\d{4})') THEN CAST(try_strptime(regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) || '-' || lpad(regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END AS date, CASE WHEN regexp_full_match(regexp_replace(hours, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(hours, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS hours
    FROM time_entry_cells
  ) WHERE client IS NOT NULL AND project IS NOT NULL AND name IS NOT NULL AND task IS NOT NULL
      AND date IS NOT NULL AND hours IS NOT NULL
)

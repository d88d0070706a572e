-- Cleaned sheet rows per export file, as the loads produce them.
allocation_cells AS (
  SELECT export_file, landed_at, CASE WHEN client IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE client END AS client, CASE WHEN project IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE project END AS project, CASE WHEN role IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE role END AS role, CASE WHEN name IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END AS name, CASE WHEN task IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE task END AS task, CASE WHEN start_date IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE start_date END AS start_date, CASE WHEN end_date IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE end_date END AS end_date, CASE WHEN estimated_hours IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE estimated_hours END AS estimated_hours
  FROM allocation_rows
),
allocation_typed AS (
  SELECT DISTINCT export_file, landed_at, client, project, role, name, task,
    CASE WHEN regexp_full_match(start_date, '(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?') THEN CAST(try_strptime(regexp_extract(start_date, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 1) || '-' || lpad(regexp_extract(start_date, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(start_date, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 3), 2, '0'), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(start_date, '(\d{1,2})/(\d{1,2})/(\d{4})') THEN CAST(try_strptime(regexp_extract(start_date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) || '-' || lpad(regexp_extract(start_date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(start_date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(end_date, '(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?') THEN CAST(try_strptime(regexp_extract(end_date, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 1) || '-' || lpad(regexp_extract(end_date, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(end_date, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 3), 2, '0'), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(end_date, '(\d{1,2})/(\d{1,2})/(\d{4})') THEN CAST(try_strptime(regexp_extract(end_date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) || '-' || lpad(regexp_extract(end_date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(end_date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END AS end_date,
    COALESCE(TRY_CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(estimated_hours, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(estimated_hours, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT), 0) AS estimated_hours
  FROM allocation_cells
),
cleaned_allocations AS (
  SELECT export_file, landed_at,
    CASE WHEN regexp_replace(client, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(client, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS client, CASE WHEN regexp_replace(project, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(project, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS project, CASE WHEN regexp_replace(role, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(role, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS role,
    CASE WHEN regexp_replace(name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS name, CASE WHEN regexp_replace(task, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(task, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS task, start_date, end_date, estimated_hours
  FROM allocation_typed WHERE end_date >= start_date
),
time_entry_cells AS (
  SELECT export_file, landed_at, CASE WHEN client IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE client END AS client, CASE WHEN project IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE project END AS project, CASE WHEN name IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END AS name, CASE WHEN task IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE task END AS task, CASE WHEN date IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END AS date, CASE WHEN hours IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE hours END AS hours, CASE WHEN note IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE note END AS note, CASE WHEN billable IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE billable END AS billable
  FROM time_entry_rows
),
cleaned_time_entries AS (
  SELECT DISTINCT * FROM (
    SELECT export_file, landed_at,
      CASE WHEN regexp_replace(client, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(client, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS client, CASE WHEN regexp_replace(project, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(project, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS project, CASE WHEN regexp_replace(name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS name, CASE WHEN regexp_replace(task, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(task, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS task,
      CASE WHEN regexp_full_match(date, '(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?') THEN CAST(try_strptime(regexp_extract(date, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 1) || '-' || lpad(regexp_extract(date, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(date, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 3), 2, '0'), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(date, '(\d{1,2})/(\d{1,2})/(\d{4})') THEN CAST(try_strptime(regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) || '-' || lpad(regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(date, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END AS date, CASE WHEN regexp_full_match(regexp_replace(hours, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(hours, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS hours,
      COALESCE(CASE WHEN regexp_replace(note, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(note, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END, 'No Note') AS note, CASE lower(regexp_replace(billable, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS billable
    FROM time_entry_cells
  ) WHERE client IS NOT NULL AND project IS NOT NULL AND name IS NOT NULL AND task IS NOT NULL
      AND date IS NOT NULL AND hours IS NOT NULL
),
load_allocations AS (SELECT client, project, role, name, task, start_date, end_date, estimated_hours FROM cleaned_allocations),
load_time_entries AS (SELECT client, project, name, task, date, hours, note, billable FROM cleaned_time_entries),
stage_allocations AS (SELECT DISTINCT * FROM load_allocations),
stage_time_entries AS (SELECT DISTINCT * FROM load_time_entries)

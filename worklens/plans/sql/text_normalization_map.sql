WITH v AS (
  SELECT DISTINCT raw_value FROM (
    SELECT unnest([client, project, role, name, task]) AS raw_value FROM allocation_rows
    UNION ALL
    SELECT unnest([client, project, name, task, note]) AS raw_value FROM time_entry_rows
  ) WHERE raw_value IS NOT NULL AND raw_value NOT IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
)
SELECT raw_value, CASE WHEN regexp_replace(raw_value, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(raw_value, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS cleaned FROM v

WITH v AS (
  SELECT DISTINCT raw_value FROM (
    SELECT hours AS raw_value FROM time_entry_rows
    UNION ALL SELECT estimated_hours FROM allocation_rows
  ) WHERE raw_value IS NOT NULL
)
SELECT raw_value, regexp_full_match(regexp_replace(raw_value, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
       CASE WHEN regexp_full_match(regexp_replace(raw_value, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(raw_value, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS hours, COALESCE(TRY_CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(raw_value, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(raw_value, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT), 0) AS estimate
FROM v

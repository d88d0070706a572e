WITH v AS (
  SELECT DISTINCT raw_value FROM (
    SELECT date AS raw_value FROM time_entry_rows
    UNION ALL SELECT start_date FROM allocation_rows
    UNION ALL SELECT end_date FROM allocation_rows
  ) WHERE raw_value IS NOT NULL
)
SELECT raw_value, CASE WHEN regexp_full_match(raw_value, '(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?') THEN CAST(try_strptime(regexp_extract(raw_value, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 1) || '-' || lpad(regexp_extract(raw_value, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 2), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$', 3), 2, '0'), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(raw_value, '(\d{1,2})/(\d{1,2})/(\d{4})') THEN CAST(try_strptime(regexp_extract(raw_value, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) || '-' || lpad(regexp_extract(raw_value, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(raw_value, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2), 2, '0'), '%Y-%m-%d') AS DATE) END AS parsed FROM v

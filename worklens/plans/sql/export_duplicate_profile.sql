WITH raw AS (
  SELECT export_file, MAX(landed_at) AS landed_at, COUNT(*) AS raw_rows FROM time_entry_rows GROUP BY export_file
), kept AS (
  SELECT export_file, landed_at, client, project, name, task, date, hours, note, billable FROM cleaned_time_entries
), repeated AS (
  SELECT k.export_file, COUNT(*) AS clean_rows,
    COUNT(*) FILTER (WHERE EXISTS (
      SELECT 1 FROM kept o
      WHERE (o.landed_at < k.landed_at OR (o.landed_at = k.landed_at AND o.export_file < k.export_file))
        AND o.client IS NOT DISTINCT FROM k.client AND o.project IS NOT DISTINCT FROM k.project
        AND o.name IS NOT DISTINCT FROM k.name AND o.task IS NOT DISTINCT FROM k.task
        AND o.date IS NOT DISTINCT FROM k.date AND o.hours IS NOT DISTINCT FROM k.hours
        AND o.note IS NOT DISTINCT FROM k.note AND o.billable IS NOT DISTINCT FROM k.billable)) AS repeated_rows
  FROM kept k GROUP BY k.export_file
)
SELECT raw.export_file, raw.landed_at, raw.raw_rows, COALESCE(repeated.clean_rows, 0) AS clean_rows,
       COALESCE(repeated.repeated_rows, 0) AS repeated_rows
FROM raw LEFT JOIN repeated ON raw.export_file = repeated.export_file

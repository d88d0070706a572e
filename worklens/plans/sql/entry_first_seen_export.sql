SELECT client, project, name, task, date, hours, note, billable,
       first(export_file ORDER BY landed_at, export_file) AS first_export_file, MIN(landed_at) AS first_landed_at,
       COUNT(DISTINCT export_file) AS export_count
FROM cleaned_time_entries GROUP BY client, project, name, task, date, hours, note, billable

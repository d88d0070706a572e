SELECT component, CAST(ts AS DATE) AS day, COUNT(*) AS log_count FROM parsed_logs GROUP BY component, CAST(ts AS DATE)

SELECT component, hour, COUNT(*) AS log_count FROM parsed_logs GROUP BY component, hour

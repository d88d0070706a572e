SELECT level, hour, COUNT(*) AS log_count FROM parsed_logs GROUP BY level, hour

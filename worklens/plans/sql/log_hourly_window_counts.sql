SELECT component, date_trunc('hour', ts) AS window_start, COUNT(*) AS log_count
FROM parsed_logs WHERE ts IS NOT NULL GROUP BY component, date_trunc('hour', ts)

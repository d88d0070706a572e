SELECT f.host, p.hour, COUNT(*) AS log_count
FROM parsed_logs p JOIN log_files f ON p.path = f.path GROUP BY f.host, p.hour

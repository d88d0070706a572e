SELECT component, COUNT(*) AS lines, COUNT(*) FILTER (WHERE level = 'ERROR') AS error_lines,
       COUNT(*) FILTER (WHERE level = 'WARN') AS warn_lines,
       COUNT(*) FILTER (WHERE level = 'ERROR') / COUNT(*) AS error_share
FROM parsed_logs GROUP BY component

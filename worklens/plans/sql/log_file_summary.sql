WITH per_file AS (
  SELECT f.path, COUNT(*) AS lines, COUNT(*) FILTER (WHERE f.matched) AS parsed_lines,
         MIN(p.ts) AS first_ts, MAX(p.ts) AS last_ts
  FROM log_fields f LEFT JOIN parsed_logs p ON f.path = p.path AND f.line_no = p.line_no
  GROUP BY f.path
)
SELECT lf.path, lf.app_id, lf.host, COALESCE(per_file.lines, 0) AS lines,
       COALESCE(per_file.parsed_lines, 0) AS parsed_lines, per_file.first_ts, per_file.last_ts
FROM log_files lf LEFT JOIN per_file ON lf.path = per_file.path
WHERE lf.path LIKE '%.log'

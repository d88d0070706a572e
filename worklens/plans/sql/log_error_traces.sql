-- Segment number: running count of non-trace lines (matching or empty) in line order.
WITH s AS (
  SELECT path, line_no, value, matched, level, component,
         matched OR length(value) = 0 AS boundary,
         SUM(CASE WHEN matched OR length(value) = 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM log_fields
), t AS (
  SELECT path, seg, COUNT(*) AS trace_lines, arg_min(value, line_no) AS first_trace
  FROM s WHERE NOT boundary GROUP BY path, seg
)
SELECT s.path, s.line_no, s.component, COALESCE(t.trace_lines, 0) AS trace_lines, t.first_trace
FROM s LEFT JOIN t ON s.path = t.path AND s.seg = t.seg
WHERE s.matched AND s.level = 'ERROR'

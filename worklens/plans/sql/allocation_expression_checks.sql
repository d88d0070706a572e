SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
SELECT 'start_date <= end_date' AS check_name, COUNT(*) FILTER (WHERE NOT (start_date <= end_date)) AS failures FROM stage_allocations
UNION ALL SELECT 'estimated_hours >= 0', COUNT(*) FILTER (WHERE NOT (estimated_hours >= 0)) FROM stage_allocations
)

SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
SELECT 'stage_time_entries' AS table_name, 'date' AS column_name, 'not_null' AS check_name, COUNT(*) FILTER (WHERE date IS NULL) AS failures FROM stage_time_entries
UNION ALL SELECT 'stage_time_entries', 'client', 'not_null', COUNT(*) FILTER (WHERE client IS NULL) FROM stage_time_entries
UNION ALL SELECT 'stage_time_entries', 'project', 'not_null', COUNT(*) FILTER (WHERE project IS NULL) FROM stage_time_entries
UNION ALL SELECT 'stage_time_entries', 'name', 'not_null', COUNT(*) FILTER (WHERE name IS NULL) FROM stage_time_entries
UNION ALL SELECT 'stage_time_entries', 'hours', 'not_null', COUNT(*) FILTER (WHERE hours IS NULL) FROM stage_time_entries
UNION ALL SELECT 'stage_time_entries', 'billable', 'not_null', COUNT(*) FILTER (WHERE billable IS NULL) FROM stage_time_entries
UNION ALL SELECT 'stage_time_entries', 'billable', 'accepted_values', COUNT(DISTINCT billable) FILTER (WHERE billable NOT IN (true, false)) FROM stage_time_entries
UNION ALL SELECT 'stage_allocations', 'client', 'not_null', COUNT(*) FILTER (WHERE client IS NULL) FROM stage_allocations
UNION ALL SELECT 'stage_allocations', 'project', 'not_null', COUNT(*) FILTER (WHERE project IS NULL) FROM stage_allocations
UNION ALL SELECT 'stage_allocations', 'role', 'not_null', COUNT(*) FILTER (WHERE role IS NULL) FROM stage_allocations
UNION ALL SELECT 'stage_allocations', 'name', 'not_null', COUNT(*) FILTER (WHERE name IS NULL) FROM stage_allocations
UNION ALL SELECT 'stage_allocations', 'start_date', 'not_null', COUNT(*) FILTER (WHERE start_date IS NULL) FROM stage_allocations
UNION ALL SELECT 'stage_allocations', 'end_date', 'not_null', COUNT(*) FILTER (WHERE end_date IS NULL) FROM stage_allocations
UNION ALL SELECT 'stage_allocations', 'estimated_hours', 'not_null', COUNT(*) FILTER (WHERE estimated_hours IS NULL) FROM stage_allocations
)

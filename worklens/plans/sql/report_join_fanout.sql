WITH e AS (
  SELECT name, COUNT(*) AS entry_count, SUM(hours) AS tracked_hours
  FROM load_time_entries WHERE hours > 0 AND name IS NOT NULL GROUP BY name
), a AS (
  SELECT name, role, COUNT(*) AS allocation_count, CAST(SUM(estimated_hours) AS BIGINT) AS allocated_hours
  FROM load_allocations WHERE name IS NOT NULL GROUP BY name, role
)
SELECT a.name, a.role, e.entry_count, a.allocation_count, e.entry_count * a.allocation_count AS pair_count,
       e.tracked_hours, a.allocated_hours
FROM e JOIN a ON e.name = a.name

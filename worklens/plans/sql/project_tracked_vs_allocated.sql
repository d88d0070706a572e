WITH e AS (
  SELECT client, project, SUM(hours) AS tracked_hours, COUNT(*) AS entry_count
  FROM stage_time_entries GROUP BY client, project
), a AS (
  SELECT client, project, CAST(SUM(estimated_hours) AS BIGINT) AS allocated_hours, COUNT(*) AS allocation_count
  FROM stage_allocations GROUP BY client, project
)
SELECT COALESCE(e.client, a.client) AS client, COALESCE(e.project, a.project) AS project,
       COALESCE(e.tracked_hours, 0.0) AS tracked_hours, COALESCE(e.entry_count, 0) AS entry_count,
       COALESCE(a.allocated_hours, 0) AS allocated_hours, COALESCE(a.allocation_count, 0) AS allocation_count
FROM e FULL OUTER JOIN a ON e.client IS NOT DISTINCT FROM a.client AND e.project IS NOT DISTINCT FROM a.project

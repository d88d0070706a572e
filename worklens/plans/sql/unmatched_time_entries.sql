WITH g AS (
  SELECT client, project, name, task, COUNT(*) AS entry_count, SUM(hours) AS hours
  FROM stage_time_entries GROUP BY client, project, name, task
), f AS (
  SELECT g.*,
    client IS NULL OR client NOT IN (SELECT client FROM stage_allocations WHERE client IS NOT NULL) AS client_missing,
    project IS NULL OR project NOT IN (SELECT project FROM stage_allocations WHERE project IS NOT NULL) AS project_missing,
    task IS NULL OR task NOT IN (SELECT task FROM stage_allocations WHERE task IS NOT NULL) AS task_missing,
    name IS NULL OR name NOT IN (SELECT name FROM stage_allocations WHERE name IS NOT NULL) AS member_missing
  FROM g
)
SELECT client, project, name, task, client_missing, project_missing, task_missing, member_missing, entry_count, hours
FROM f WHERE client_missing OR project_missing OR task_missing OR member_missing

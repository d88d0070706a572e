WITH p AS (
  SELECT project AS project_name, md5(client) AS client_id, MIN(start_date) AS project_start_date,
         MAX(end_date) AS project_end_date
  FROM stage_allocations GROUP BY project, client
)
SELECT e.client, e.project, e.name, e.task, e.date, e.hours, e.note, e.billable, p.project_start_date, p.project_end_date,
       CAST(CASE WHEN e.date < p.project_start_date THEN p.project_start_date - e.date
                 ELSE e.date - p.project_end_date END AS INTEGER) AS days_outside
FROM stage_time_entries e JOIN p ON e.project = p.project_name AND md5(e.client) = p.client_id
WHERE e.date < p.project_start_date OR e.date > p.project_end_date

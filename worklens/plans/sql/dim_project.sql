SELECT md5(project) AS project_id, md5(client) AS client_id, project AS project_name,
       MIN(start_date) AS project_start_date, MAX(end_date) AS project_end_date
FROM stage_allocations GROUP BY project, client

SELECT DISTINCT md5(task) AS task_id, task AS task_name FROM stage_allocations

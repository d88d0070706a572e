SELECT DISTINCT md5(client) AS client_id, client AS client_name FROM stage_allocations

SELECT DISTINCT md5(role) AS role_id, role AS role_name FROM stage_allocations

SELECT DISTINCT md5(name) AS team_member_id, md5(role) AS role_id, name AS team_member_name FROM stage_allocations

SELECT name, COUNT(DISTINCT role) AS roles, list_sort(list(DISTINCT role)) AS role_list
FROM stage_allocations WHERE name IS NOT NULL AND role IS NOT NULL
GROUP BY name HAVING COUNT(DISTINCT role) >= 2

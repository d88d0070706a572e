SELECT project, COUNT(DISTINCT client) AS clients, list_sort(list(DISTINCT client)) AS client_list
FROM stage_allocations WHERE project IS NOT NULL AND client IS NOT NULL
GROUP BY project HAVING COUNT(DISTINCT client) >= 2

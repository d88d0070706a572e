SELECT name, date, SUM(hours) AS hours, COUNT(*) AS entries, COUNT(DISTINCT project) AS projects
FROM stage_time_entries GROUP BY name, date

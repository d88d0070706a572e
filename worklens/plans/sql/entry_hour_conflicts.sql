SELECT client, project, name, task, date, note, COUNT(DISTINCT hours) AS versions, MIN(hours) AS min_hours,
       MAX(hours) AS max_hours
FROM stage_time_entries GROUP BY client, project, name, task, date, note HAVING COUNT(DISTINCT hours) >= 2

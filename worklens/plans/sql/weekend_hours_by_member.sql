SELECT name, SUM(hours) AS weekend_hours, COUNT(DISTINCT date) AS weekend_days, COUNT(*) AS weekend_entries
FROM stage_time_entries WHERE isodow(date) IN (6, 7) GROUP BY name

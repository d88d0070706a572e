SELECT client, CAST(date_trunc('month', date) AS DATE) AS month, SUM(hours) AS hours, COUNT(*) AS entries,
       COUNT(DISTINCT name) AS people
FROM stage_time_entries GROUP BY client, CAST(date_trunc('month', date) AS DATE)

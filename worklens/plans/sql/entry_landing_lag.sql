SELECT CAST(floor((CAST(timezone('UTC', landed_at) AS DATE) - date) / 7) AS BIGINT) AS lag_weeks,
       COUNT(*) AS entries, SUM(hours) AS hours
FROM cleaned_time_entries GROUP BY 1

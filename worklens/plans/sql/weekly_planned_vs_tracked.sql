-- Day by day: every day of an allocation carries estimate / days; weeks start on Monday.
WITH planned AS (
  SELECT name, CAST(date_trunc('week', d) AS DATE) AS week_start,
         SUM(estimated_hours / (end_date - start_date + 1)) AS planned_hours
  FROM (
    SELECT name, start_date, end_date, estimated_hours,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS d
    FROM stage_allocations WHERE name IS NOT NULL
  ) GROUP BY 1, 2
), tracked AS (
  SELECT name, CAST(date_trunc('week', date) AS DATE) AS week_start, SUM(hours) AS tracked_hours
  FROM stage_time_entries WHERE name IS NOT NULL GROUP BY 1, 2
), both_sides AS (
  SELECT COALESCE(p.name, t.name) AS name, COALESCE(p.week_start, t.week_start) AS week_start,
         COALESCE(p.planned_hours, 0.0) AS planned_hours, COALESCE(t.tracked_hours, 0.0) AS tracked_hours
  FROM planned p FULL OUTER JOIN tracked t ON p.name = t.name AND p.week_start = t.week_start
)
SELECT *, CASE WHEN planned_hours > 0 THEN tracked_hours / planned_hours END AS utilisation FROM both_sides

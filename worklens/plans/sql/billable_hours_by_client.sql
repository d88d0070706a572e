WITH s AS (
  SELECT client,
    COALESCE(SUM(hours) FILTER (WHERE billable), 0.0) AS billable_hours,
    COALESCE(SUM(hours) FILTER (WHERE NOT billable), 0.0) AS non_billable_hours,
    COALESCE(SUM(hours) FILTER (WHERE billable IS NULL), 0.0) AS unknown_hours
  FROM stage_time_entries GROUP BY client
)
SELECT *, CASE WHEN billable_hours + non_billable_hours <> 0
               THEN billable_hours / (billable_hours + non_billable_hours) END AS billable_share
FROM s

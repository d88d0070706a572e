WITH c AS (
  SELECT hour, component, COUNT(*) AS log_count FROM parsed_logs WHERE hour IS NOT NULL GROUP BY hour, component
), r AS (
  SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY log_count DESC, component) AS INTEGER) AS rank,
         component, log_count
  FROM c
)
SELECT * FROM r WHERE rank <= 3

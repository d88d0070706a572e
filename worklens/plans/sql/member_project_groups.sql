-- Transitive closure of "shares a planned project" between people.
WITH RECURSIVE links AS (
  SELECT DISTINCT name, project FROM stage_allocations WHERE name IS NOT NULL AND project IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.name AS name, b.name AS other FROM links a JOIN links b ON a.project = b.project
), reach(name, other) AS (
  SELECT name, other FROM pairs
  UNION
  SELECT r.name, p.other FROM reach r JOIN pairs p ON r.other = p.name
), groups AS (
  SELECT name, MIN(other) AS group_key FROM reach GROUP BY name
)
SELECT name, group_key, COUNT(*) OVER (PARTITION BY group_key) AS group_size FROM groups

-- Brute force: pair every two distinct staged rows of a person.
WITH r AS (SELECT *, row_number() OVER () AS rid FROM stage_allocations WHERE name IS NOT NULL)
SELECT a.name, COUNT(*) AS overlapping_pairs,
       CAST(SUM(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1) AS BIGINT) AS overlap_days
FROM r a JOIN r b ON a.name = b.name AND a.rid < b.rid
WHERE a.start_date <= b.end_date AND b.start_date <= a.end_date
GROUP BY a.name

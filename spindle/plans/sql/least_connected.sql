-- Names of the nodes at the min degree.
WITH p AS (SELECT string_split(value, ' ') AS parts FROM appearance_lines),
d AS (SELECT parts[1] AS id, CAST(sum(len(parts) - 1) AS BIGINT) AS connections FROM p GROUP BY parts[1])
SELECT d.id, d.connections, n.name
FROM d JOIN character_names n ON d.id = n.id
WHERE d.connections = (SELECT min(connections) FROM d)
ORDER BY n.name NULLS FIRST, d.id

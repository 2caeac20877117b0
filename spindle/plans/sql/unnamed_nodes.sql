-- Nodes with a degree and no name row.
WITH p AS (SELECT string_split(value, ' ') AS parts FROM appearance_lines),
d AS (SELECT parts[1] AS id, CAST(sum(len(parts) - 1) AS BIGINT) AS connections FROM p GROUP BY parts[1])
SELECT id, connections FROM d
WHERE NOT EXISTS (SELECT 1 FROM character_names n WHERE n.id = d.id)

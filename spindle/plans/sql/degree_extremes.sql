-- Smallest and largest node degree.
WITH p AS (SELECT string_split(value, ' ') AS parts FROM appearance_lines),
d AS (SELECT parts[1] AS id, CAST(sum(len(parts) - 1) AS BIGINT) AS connections FROM p GROUP BY parts[1])
SELECT min(connections) AS min_connections, max(connections) AS max_connections FROM d

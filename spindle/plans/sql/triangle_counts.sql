-- How closely the neighbours of each node are linked among themselves.
WITH p AS (SELECT line_id, unnest(string_split(value, ' ')) AS piece,
                  unnest(generate_series(1, len(string_split(value, ' ')))) AS i FROM appearance_lines),
q AS (SELECT line_id, piece, row_number() OVER (PARTITION BY line_id ORDER BY i) AS i FROM p WHERE piece <> ''),
l AS (SELECT a.piece AS a, b.piece AS b FROM q a JOIN q b USING (line_id) WHERE a.i = 1 AND a.piece <> b.piece),
e AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
d AS (SELECT a AS id, count(*) AS connections FROM e GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS n_triangles
      FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY x.a),
r AS (SELECT id, coalesce(connections, 0) AS connections, coalesce(n_triangles, 0) AS n_triangles
      FROM (SELECT DISTINCT piece AS id FROM q) LEFT JOIN d USING (id) LEFT JOIN t USING (id))
SELECT id, connections, n_triangles,
       CASE WHEN connections >= 2 THEN n_triangles / (connections * (connections - 1) / 2) END AS clustering FROM r

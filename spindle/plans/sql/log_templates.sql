-- Kinds of log messages with their changing words blanked out.
WITH t AS (SELECT line_id, [CASE WHEN regexp_matches(w, '[0-9]') THEN '*' ELSE w END FOR w IN string_split(value, ' ')] AS p
           FROM log_lines),
g AS (SELECT p, count(*) AS n, min(line_id) AS first_line_id, max(line_id) AS last_line_id FROM t GROUP BY p),
i AS (SELECT p, unnest(generate_series(1, len(p))) AS i FROM g),
u AS (SELECT p, i, p[i] AS word, list_concat(list_concat(p[1:i - 1], [NULL]), p[i + 1:]) AS others FROM i),
c AS (SELECT *, count(*) OVER (PARTITION BY i, others) AS different FROM u),
s AS (SELECT p, string_agg(CASE WHEN different > 20 THEN '*' ELSE word END, ' ' ORDER BY i) AS template FROM c GROUP BY p)
SELECT template, CAST(sum(n) AS BIGINT) AS n, min(first_line_id) AS first_line_id, max(last_line_id) AS last_line_id
FROM g JOIN s USING (p) GROUP BY template

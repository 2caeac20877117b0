-- The ten cues that fit each of three keyword searches best.
WITH l AS (
    SELECT line_id, value,
           regexp_full_match(value, '[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}') AS opens
    FROM text_lines),
b AS (
    SELECT *, max(CASE WHEN opens OR value = '' THEN line_id END) OVER (ORDER BY line_id) AS boundary FROM l),
c AS (SELECT line_id, value FROM l WHERE opens),
t AS (
    SELECT c.line_id, b.line_id AS place, b.value FROM b JOIN c ON b.boundary = c.line_id WHERE NOT b.opens),
k AS (
    SELECT line_id, unnest(string_split(lower(regexp_replace(value, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')), ' ')) AS word FROM t),
p AS (
    SELECT line_id, word, count(*) AS tf FROM k
    WHERE regexp_matches(word, '[^\x00-\x20]') AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = k.word)
    GROUP BY line_id, word),
n AS (SELECT (SELECT count(*) FROM c) AS texts, (SELECT sum(tf) FROM p) AS words),
i AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS df, sum(tf) OVER (PARTITION BY line_id) AS len FROM p),
q(search, word) AS (
    VALUES (1, 'spark'), (1, 'query'), (2, 'slow'), (2, 'cluster'), (2, 'node'), (3, 'stream'), (3, 'join')),
s AS (
    SELECT search, line_id, sum(ln(1 + (texts - df + 0.5) / (df + 0.5)) * 2.2 * tf
                                / (tf + 1.2 * (0.25 + 0.75 * len / (words / texts)))) AS score
    FROM i JOIN q USING (word), n GROUP BY search, line_id),
r AS (
    SELECT *, row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, line_id) AS rank FROM s)
SELECT search, line_id, CAST(rank AS INTEGER) AS rank, score,
       ((CAST(c.value[1:2] AS BIGINT) * 60 + CAST(c.value[4:5] AS BIGINT)) * 60 + CAST(c.value[7:8] AS BIGINT)) * 1000
           + CAST(c.value[10:12] AS BIGINT) AS start_ms,
       coalesce((SELECT string_agg(value, chr(10) ORDER BY place) FROM t WHERE t.line_id = r.line_id), '') AS text
FROM r JOIN c USING (line_id) WHERE rank <= 10

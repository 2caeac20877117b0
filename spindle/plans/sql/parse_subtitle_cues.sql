-- Timed cues: each time line with the line before it and the text lines after it.
WITH l AS (
    SELECT line_id, value, lag(value) OVER (ORDER BY line_id) AS cue_no,
           regexp_full_match(value, '[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}') AS opens
    FROM text_lines),
b AS (
    SELECT *, max(CASE WHEN opens OR value = '' THEN line_id END) OVER (ORDER BY line_id) AS boundary FROM l),
t AS (
    SELECT boundary, count(*) AS n_lines, string_agg(value, chr(10) ORDER BY line_id) AS text
    FROM b WHERE NOT opens AND value <> '' GROUP BY boundary)
SELECT line_id, cue_no,
       ((CAST(value[1:2] AS BIGINT) * 60 + CAST(value[4:5] AS BIGINT)) * 60 + CAST(value[7:8] AS BIGINT)) * 1000
           + CAST(value[10:12] AS BIGINT) AS start_ms,
       ((CAST(value[18:19] AS BIGINT) * 60 + CAST(value[21:22] AS BIGINT)) * 60 + CAST(value[24:25] AS BIGINT)) * 1000
           + CAST(value[27:29] AS BIGINT) AS end_ms,
       CAST(coalesce(n_lines, 0) AS INTEGER) AS n_lines, coalesce(text, '') AS text
FROM l LEFT JOIN t ON t.boundary = l.line_id
WHERE opens

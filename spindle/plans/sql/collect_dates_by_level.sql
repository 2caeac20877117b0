-- All date texts of each level, sorted.
WITH s AS (SELECT line_id, value, regexp_replace(value, ':+$', '') AS stripped FROM log_lines),
p AS (SELECT line_id, CASE WHEN value = '' THEN [''] WHEN stripped = '' THEN CAST([] AS VARCHAR[])
                           ELSE string_split(stripped, ':') END AS parts FROM s),
g AS (SELECT line_id, parts[1] AS level, parts[2] AS date_text FROM p WHERE len(parts) >= 2)
SELECT level, list_sort(list(date_text)) AS date_texts FROM g GROUP BY level

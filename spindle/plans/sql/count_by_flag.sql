-- Records per flag value.
WITH s AS (SELECT line_id, value, regexp_replace(value, ',+$', '') AS stripped FROM record_lines),
p AS (SELECT line_id, CASE WHEN value = '' THEN [''] WHEN stripped = '' THEN CAST([] AS VARCHAR[])
                           ELSE string_split(stripped, ',') END AS f FROM s),
r AS (SELECT line_id, f[1] AS id, f[2] AS str_value, substr(f[3], 1, 1) AS letter,
             TRY_CAST(f[4] AS INTEGER) AS int_value, TRY_CAST(f[5] AS DOUBLE) AS double_value,
             coalesce(lower(f[6]) = 'true', false) AS bool_value
      FROM p
      WHERE len(f) >= 6 AND f[3] <> ''
        AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND TRY_CAST(f[5] AS DOUBLE) IS NOT NULL)
SELECT bool_value, count(*) AS n FROM r GROUP BY bool_value

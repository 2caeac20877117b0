-- SHA-1 of each record's text with a null id in front.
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
        AND TRY_CAST(f[5] AS DOUBLE) IS NOT NULL),
j AS (SELECT *, CASE
        WHEN double_value = 0 THEN '0.0'
        WHEN abs(double_value) >= 0.001 AND abs(double_value) < 10000000 THEN CAST(double_value AS VARCHAR)
        ELSE (CASE WHEN double_value < 0 THEN '-' ELSE '' END) || dg[1] || '.' ||
             (CASE WHEN len(dg) > 1 THEN dg[2:] ELSE '0' END) || 'E' || CAST(ex AS VARCHAR) END AS double_text
      FROM (SELECT *,
          CASE WHEN contains(t, 'e') THEN rtrim(replace(split_part(t, 'e', 1), '.', ''), '0')
               WHEN split_part(t, '.', 1) <> '0' THEN rtrim(replace(t, '.', ''), '0')
               ELSE rtrim(ltrim(split_part(t, '.', 2), '0'), '0') END AS dg,
          CASE WHEN contains(t, 'e') THEN CAST(split_part(t, 'e', 2) AS INTEGER)
               WHEN split_part(t, '.', 1) <> '0' THEN len(split_part(t, '.', 1)) - 1
               ELSE -(len(split_part(t, '.', 2)) - len(ltrim(split_part(t, '.', 2), '0')) + 1) END AS ex
        FROM (SELECT *, ltrim(CAST(double_value AS VARCHAR), '-') AS t FROM r)))
SELECT line_id, sha1(concat_ws(',', 'null', str_value, letter, CAST(int_value AS VARCHAR), double_text, CAST(bool_value AS VARCHAR))) AS fingerprint FROM j

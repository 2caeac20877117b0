-- Item similarity on the training set of each per-user holdout.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS rk FROM movie_ratings),
sets AS (SELECT * FROM (VALUES ('a', 1, 10), ('b', 11, 20)) v(set_name, lo, hi)),
e AS (SELECT sets.set_name, r.line_no FROM r JOIN sets ON r.rk BETWEEN sets.lo AND sets.hi),
t AS (SELECT set_name, line_no FROM
        (SELECT *, row_number() OVER (PARTITION BY set_name ORDER BY line_no) AS k FROM e) WHERE k <= 100000),
l AS (SELECT sets.set_name, m.user_id, m.item_id, CAST(m.rating AS BIGINT) AS rating
      FROM movie_ratings m CROSS JOIN sets
      WHERE m.item_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM t WHERE t.set_name = sets.set_name AND t.line_no = m.line_no)),
m AS (SELECT a.set_name, a.item_id AS item1, b.item_id AS item2, sum(CASE WHEN r1 IS NOT NULL AND r2 IS NOT NULL THEN r1 * r2 END) AS sxy,
       sum(CASE WHEN r1 IS NOT NULL AND r2 IS NOT NULL THEN r1 * r1 END) AS sxx,
       sum(CASE WHEN r1 IS NOT NULL AND r2 IS NOT NULL THEN r2 * r2 END) AS syy,
       count(CASE WHEN r1 IS NOT NULL AND r2 IS NOT NULL THEN 1 END) AS cnt
      FROM l a JOIN l b ON a.set_name = b.set_name AND a.user_id = b.user_id AND a.item_id < b.item_id
      CROSS JOIN LATERAL (SELECT a.rating AS r1, b.rating AS r2)
      GROUP BY a.set_name, a.item_id, b.item_id)
SELECT set_name, item1, item2, CASE WHEN sqrt(CAST(sxx AS DOUBLE)) * sqrt(CAST(syy AS DOUBLE)) = 0 THEN NULL
            ELSE CAST(sxy AS DOUBLE) / (sqrt(CAST(sxx AS DOUBLE)) * sqrt(CAST(syy AS DOUBLE))) END AS score,
       CAST(cnt AS BIGINT) AS num_pairs FROM m

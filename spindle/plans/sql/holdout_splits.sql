-- Two per-user holdouts: ranks 1-10 ('a') and 11-20 ('b'), at most 100,000 test lines each.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS rk FROM movie_ratings),
sets AS (SELECT * FROM (VALUES ('a', 1, 10), ('b', 11, 20)) v(set_name, lo, hi)),
e AS (SELECT sets.set_name, r.line_no FROM r JOIN sets ON r.rk BETWEEN sets.lo AND sets.hi),
t AS (SELECT set_name, line_no FROM
        (SELECT *, row_number() OVER (PARTITION BY set_name ORDER BY line_no) AS k FROM e) WHERE k <= 100000)
SELECT sets.set_name, CASE WHEN t.line_no IS NOT NULL THEN 'test' ELSE 'train' END AS split,
       m.line_no, m.user_id, m.item_id, m.rating, m.rated_at
FROM movie_ratings m CROSS JOIN sets
LEFT JOIN t ON t.set_name = sets.set_name AND t.line_no = m.line_no

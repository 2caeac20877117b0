-- Film similarities before and after the ratings since 2026-12-01 UTC.
WITH l AS (SELECT user_id, item_id, CAST(rating AS BIGINT) AS rating, coalesce(rated_at >= 1796083200, false) AS is_new
           FROM movie_ratings WHERE item_id IS NOT NULL),
p AS (SELECT a.item_id AS item1, b.item_id AS item2, a.is_new OR b.is_new AS is_new,
             CASE WHEN b.rating IS NOT NULL THEN a.rating END AS r1, CASE WHEN a.rating IS NOT NULL THEN b.rating END AS r2
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id < b.item_id),
m AS (SELECT item1, item2, count(r1) AS num_pairs, sum(r1 * r2) AS xy, sum(r1 * r1) AS xx, sum(r2 * r2) AS yy,
             count(r1) FILTER (NOT is_new) AS old_num_pairs, sum(r1 * r2) FILTER (NOT is_new) AS old_xy,
             sum(r1 * r1) FILTER (NOT is_new) AS old_xx, sum(r2 * r2) FILTER (NOT is_new) AS old_yy
      FROM p GROUP BY item1, item2)
SELECT item1, item2, CAST(old_xy AS DOUBLE) / nullif(sqrt(old_xx) * sqrt(old_yy), 0) AS old_score, old_num_pairs,
       CAST(xy AS DOUBLE) / nullif(sqrt(xx) * sqrt(yy), 0) AS score, num_pairs FROM m

-- Ten unrated films per user, by summed similarity times rating over the films they rated.
WITH l AS (SELECT user_id, item_id, CAST(rating AS BIGINT) AS rating FROM movie_ratings WHERE item_id IS NOT NULL),
m AS (SELECT a.item_id AS item1, b.item_id AS item2, sum(a.rating * b.rating) AS sxy,
             sum(CASE WHEN b.rating IS NOT NULL THEN a.rating * a.rating END) AS sxx,
             sum(CASE WHEN a.rating IS NOT NULL THEN b.rating * b.rating END) AS syy,
             count(a.rating * b.rating) AS num_pairs
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id < b.item_id
      GROUP BY a.item_id, b.item_id),
q AS (SELECT item1, item2, sxy / (sqrt(CAST(sxx AS DOUBLE)) * sqrt(CAST(syy AS DOUBLE))) AS score, num_pairs
      FROM m WHERE num_pairs > 0.5 AND sxx > 0 AND syy > 0),
b AS (SELECT item1 AS item_id, item2 AS neighbor_id, score, num_pairs FROM q WHERE score > 0.97
      UNION ALL SELECT item2, item1, score, num_pairs FROM q WHERE score > 0.97),
n AS (SELECT * FROM b QUALIFY row_number() OVER (
          PARTITION BY item_id ORDER BY round(score, 9) DESC, num_pairs DESC, neighbor_id) <= 10),
c AS (SELECT * FROM movie_ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, line_no DESC) = 1),
s AS (SELECT c.user_id, n.neighbor_id AS item_id, sum(n.score * c.rating) AS strength
      FROM c JOIN n ON n.item_id = c.item_id
      WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.user_id = c.user_id AND l.item_id = n.neighbor_id)
      GROUP BY c.user_id, n.neighbor_id),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(strength, 6) DESC, item_id) AS rank FROM s),
t AS (SELECT item_id, min(title) AS title FROM movie_catalog GROUP BY item_id)
SELECT k.user_id, k.item_id, CAST(k.rank AS INTEGER) AS rank, k.strength, t.title
FROM k LEFT JOIN t ON t.item_id = k.item_id
WHERE k.rank <= 10

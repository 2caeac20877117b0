-- The ten films most similar to film 252, with titles.
WITH l AS (SELECT user_id, item_id, CAST(rating AS BIGINT) AS rating FROM movie_ratings WHERE item_id IS NOT NULL),
m AS (SELECT a.item_id AS item1, b.item_id AS item2, sum(CASE WHEN r1 IS NOT NULL AND r2 IS NOT NULL THEN r1 * r2 END) AS sxy,
       sum(CASE WHEN r1 IS NOT NULL AND r2 IS NOT NULL THEN r1 * r1 END) AS sxx,
       sum(CASE WHEN r1 IS NOT NULL AND r2 IS NOT NULL THEN r2 * r2 END) AS syy,
       count(CASE WHEN r1 IS NOT NULL AND r2 IS NOT NULL THEN 1 END) AS cnt
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id < b.item_id
      CROSS JOIN LATERAL (SELECT a.rating AS r1, b.rating AS r2)
      GROUP BY a.item_id, b.item_id),
s AS (SELECT item1, item2, CASE WHEN sqrt(CAST(sxx AS DOUBLE)) * sqrt(CAST(syy AS DOUBLE)) = 0 THEN NULL
            ELSE CAST(sxy AS DOUBLE) / (sqrt(CAST(sxx AS DOUBLE)) * sqrt(CAST(syy AS DOUBLE))) END AS score,
       CAST(cnt AS BIGINT) AS num_pairs FROM m),
q AS (SELECT CASE WHEN item1 = 252 THEN item2 ELSE item1 END AS item_id, score, num_pairs FROM s
      WHERE (item1 = 252 OR item2 = 252) AND score > 0.97 AND num_pairs > 0.5
      ORDER BY round(score, 9) DESC, num_pairs DESC, item_id LIMIT 10),
t AS (SELECT item_id, min(title) AS title FROM movie_catalog WHERE title IS NOT NULL GROUP BY item_id)
SELECT q.item_id, t.title, q.score, q.num_pairs FROM q LEFT JOIN t ON q.item_id = t.item_id
ORDER BY round(q.score, 9) DESC, q.num_pairs DESC, q.item_id

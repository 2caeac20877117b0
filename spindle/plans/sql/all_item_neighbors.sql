-- Each film's ten most similar films under the lookup thresholds.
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
q AS (SELECT * FROM s WHERE score > 0.97 AND num_pairs > 0.5),
b AS (SELECT item1 AS item_id, item2 AS neighbor_id, score, num_pairs FROM q
      UNION ALL SELECT item2, item1, score, num_pairs FROM q),
k AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, num_pairs DESC, neighbor_id) AS rank FROM b)
SELECT item_id, neighbor_id, CAST(rank AS INTEGER) AS rank, score, num_pairs FROM k WHERE rank <= 10

-- Ratings, raters and mean stars per film over valid rating lines.
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters,
       CAST(sum(rating) AS DOUBLE) / count(*) AS mean_rating
FROM movie_ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
  AND rating BETWEEN 1 AND 5
GROUP BY item_id

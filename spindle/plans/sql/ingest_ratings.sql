-- Rating lines with every field present and 1-5 stars.
SELECT line_no, user_id, item_id, rating, rated_at FROM movie_ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
  AND rating BETWEEN 1 AND 5

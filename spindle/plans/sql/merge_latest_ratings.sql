-- One current rating per user and film: greatest rated_at, then line_no.
WITH v AS (SELECT * FROM movie_ratings
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, line_no DESC) AS rn FROM v)
SELECT user_id, item_id, rating, rated_at, line_no FROM k WHERE rn = 1

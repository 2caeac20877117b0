-- Per rater, lines with a film and the co-ratings they form.
WITH f AS (SELECT user_id, item_id, count(*) AS m FROM movie_ratings GROUP BY user_id, item_id),
u AS (SELECT user_id,
             coalesce(sum(CASE WHEN item_id IS NOT NULL THEN m END), 0) AS n,
             coalesce(sum(CASE WHEN item_id IS NOT NULL THEN m * (m - 1) / 2 END), 0) AS same
      FROM f GROUP BY user_id)
SELECT user_id, CAST(n AS BIGINT) AS n_lines, CAST(n * (n - 1) / 2 - same AS BIGINT) AS n_pairs FROM u

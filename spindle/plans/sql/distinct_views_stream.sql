-- Chapters each user opened, with the first non-null view time.
SELECT user_id, chapter_id, min(viewed_at) AS first_viewed_at FROM chapter_views
WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL
GROUP BY user_id, chapter_id

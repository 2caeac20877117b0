-- View rows with user, chapter and time present, repeats kept.
SELECT user_id, chapter_id, viewed_at, shard FROM chapter_views
WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL

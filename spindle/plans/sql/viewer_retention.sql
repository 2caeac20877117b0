-- Share of the viewers who joined in a month that still watch in later months.
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', viewed_at) AS DATE) AS month FROM chapter_views
           WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL),
j AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS joined FROM m),
s AS (SELECT joined, count(DISTINCT user_id) AS n_viewers FROM j GROUP BY joined),
a AS (SELECT joined, date_diff('month', joined, month) AS months_after, count(*) AS n_active FROM j GROUP BY ALL)
SELECT joined, months_after, n_viewers, n_active, n_active / n_viewers AS retention FROM a JOIN s USING (joined)

-- Each viewer's sittings, which go on while the next view comes within 30 minutes.
WITH v AS (SELECT DISTINCT user_id, chapter_id, viewed_at FROM chapter_views
           WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL AND viewed_at IS NOT NULL),
b AS (SELECT *, CASE WHEN viewed_at <= lag(viewed_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY viewed_at)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY viewed_at) AS sitting FROM b)
SELECT user_id, min(viewed_at) AS started_at, max(viewed_at) AS ended_at, count(*) AS n_views,
       count(DISTINCT chapter_id) AS n_chapters
FROM s GROUP BY user_id, sitting

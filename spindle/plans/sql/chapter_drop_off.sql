WITH listed AS (SELECT DISTINCT course_id, chapter_id FROM course_chapters),
seen AS (
    SELECT DISTINCT v.user_id, l.course_id, l.chapter_id
    FROM chapter_views v JOIN listed l USING (chapter_id)
    WHERE v.user_id IS NOT NULL),
last_seen AS (SELECT user_id, course_id, max(chapter_id) AS chapter_id FROM seen GROUP BY ALL),
per_chapter AS (
    SELECT course_id, chapter_id,
           (SELECT count(*) FROM seen s WHERE s.course_id = l.course_id AND s.chapter_id = l.chapter_id) AS n_viewers,
           (SELECT count(*) FROM last_seen s WHERE s.course_id = l.course_id AND s.chapter_id = l.chapter_id) AS n_stopped,
           (SELECT count(*) FROM last_seen s WHERE s.course_id = l.course_id AND s.chapter_id >= l.chapter_id) AS n_reached
    FROM listed l)
SELECT course_id, chapter_id, n_viewers, n_stopped, n_stopped / nullif(n_reached, 0) AS stop_rate
FROM per_chapter

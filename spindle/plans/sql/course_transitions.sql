-- Which course viewers start after each course.
WITH c AS (SELECT DISTINCT chapter_id, course_id FROM course_chapters),
s AS (SELECT user_id, course_id, min(viewed_at) AS began FROM chapter_views JOIN c USING (chapter_id)
      WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL GROUP BY user_id, course_id),
n AS (SELECT course_id, lead(course_id) OVER (PARTITION BY user_id ORDER BY began, course_id) AS next_course_id FROM s),
p AS (SELECT course_id, next_course_id, count(*) AS n_viewers, sum(count(*)) OVER (PARTITION BY course_id) AS started
      FROM n GROUP BY course_id, next_course_id)
SELECT course_id, next_course_id, n_viewers, n_viewers / started AS share FROM p WHERE next_course_id IS NOT NULL

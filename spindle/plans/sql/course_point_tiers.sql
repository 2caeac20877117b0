-- Viewer-course pairs per completion tier.
WITH v AS (
    SELECT DISTINCT user_id, chapter_id FROM chapter_views
    WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL),
cc AS (SELECT chapter_id, course_id, count(*) AS copies FROM course_chapters GROUP BY chapter_id, course_id),
sz AS (SELECT course_id, count(*) AS n_chapters FROM course_chapters GROUP BY course_id),
w AS (SELECT v.user_id, cc.course_id, sum(cc.copies) AS watched
      FROM v JOIN cc ON v.chapter_id = cc.chapter_id GROUP BY v.user_id, cc.course_id),
p AS (SELECT CASE WHEN CAST(w.watched AS DOUBLE) / sz.n_chapters > 0.9 THEN 10
                  WHEN CAST(w.watched AS DOUBLE) / sz.n_chapters > 0.5 THEN 4
                  WHEN CAST(w.watched AS DOUBLE) / sz.n_chapters > 0.25 THEN 2
                  ELSE 0 END AS points
      FROM w JOIN sz ON w.course_id = sz.course_id)
SELECT CAST(points AS INTEGER) AS points, count(*) AS n FROM p GROUP BY points

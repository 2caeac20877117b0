-- Five folds; each test set a contiguous block of the file order.
WITH p AS (SELECT *, row_number() OVER (ORDER BY line_no) AS pos, count(*) OVER () AS n FROM movie_ratings),
b AS (SELECT *, CAST(floor((pos - 1) * 5 / n) + 1 AS INTEGER) AS block FROM p)
SELECT CAST(f.fold AS INTEGER) AS fold, CASE WHEN b.block = f.fold THEN 'test' ELSE 'train' END AS split,
       line_no, user_id, item_id, rating, rated_at
FROM b CROSS JOIN (SELECT unnest(range(1, 6)) AS fold) f

-- The catalog title of film 252.
SELECT min(title) AS title FROM movie_catalog WHERE item_id = 252 AND title IS NOT NULL
HAVING min(title) IS NOT NULL

-- Words that follow each other within a line, with how far beyond chance they do.
WITH l AS (SELECT line_id, string_split(lower(regexp_replace(value, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')), ' ') AS words
           FROM text_lines),
w AS (SELECT line_id, unnest(words) AS word, unnest(generate_series(1, len(words))) AS i FROM l),
p AS (SELECT word AS word1, lead(word) OVER (PARTITION BY line_id ORDER BY i) AS word2
      FROM w WHERE regexp_matches(word, '[^\x00-\x20]')),
k AS (SELECT word1, word2, count(*) AS n FROM p
      WHERE word2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word IN (word1, word2)) GROUP BY ALL)
SELECT word1, word2, n, CAST(n AS DOUBLE) * sum(n) OVER () /
       (sum(n) OVER (PARTITION BY word1) * sum(n) OVER (PARTITION BY word2)) AS lift FROM k

-- Occurrences of each stop word in the cleaned subtitle text.
WITH l AS (
    SELECT lower(regexp_replace(value, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')) AS line FROM text_lines),
t AS (SELECT unnest(string_split(line, ' ')) AS word FROM l WHERE regexp_matches(line, '[^\x00-\x20]')),
k AS (SELECT word FROM t WHERE regexp_matches(word, '[^\x00-\x20]'))
SELECT word, count(*) AS n FROM k
WHERE EXISTS (SELECT 1 FROM stop_words s WHERE s.word = k.word)
GROUP BY word

WITH $tokens,
lines AS (
    SELECT 'dictionary' AS list_name, entry FROM dictionary_lines
    UNION ALL SELECT 'stopwords', entry FROM stopword_lines
),
entries AS (SELECT list_name, entry, count(*) AS n_lines FROM lines WHERE entry <> '' GROUP BY ALL),
matches AS (SELECT word AS entry, count(DISTINCT doc_id) AS n_articles, count(*) AS n FROM tokens GROUP BY ALL)
SELECT list_name, entry, n_lines, count(*) OVER (PARTITION BY entry) = 2 AS in_both,
       coalesce(n_articles, 0) AS n_articles, coalesce(n, 0) AS n_occurrences
FROM entries LEFT JOIN matches USING (entry)

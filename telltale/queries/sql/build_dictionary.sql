WITH $tokens
SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS rank_no, word, count(*) AS n_occurrences,
       count(DISTINCT doc_id) AS n_articles, bool_or(listed) AS is_listed
FROM tokens
GROUP BY word
QUALIFY rank_no <= 10000

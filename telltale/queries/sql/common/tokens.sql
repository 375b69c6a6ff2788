texts AS (SELECT doc_id, shard, $words AS words FROM articles),
tokens AS (
    SELECT *, word IN (SELECT entry FROM dictionary_lines) AS listed,
           word IN (SELECT entry FROM dictionary_lines EXCEPT SELECT entry FROM stopword_lines) AS kept
    FROM (SELECT doc_id, shard, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts)
)

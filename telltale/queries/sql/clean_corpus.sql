WITH $tokens,
firsts AS (SELECT shard, doc_id, word, min(position) AS position FROM tokens WHERE kept GROUP BY ALL),
vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY min((shard, doc_id, position))) - 1 AS feature_id
    FROM firsts GROUP BY word
)
SELECT doc_id, list(word ORDER BY position) AS items, list(feature_id ORDER BY position) AS feature_ids
FROM firsts JOIN vocabulary USING (word)
GROUP BY doc_id

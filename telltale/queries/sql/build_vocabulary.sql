WITH $tokens,
long_enough AS (SELECT doc_id FROM tokens WHERE kept GROUP BY doc_id HAVING count(DISTINCT word) >= 3)
SELECT row_number() OVER (ORDER BY min((shard, doc_id, position))) - 1 AS feature_id, word AS item,
       arg_min(doc_id, (shard, doc_id)) AS first_doc_id, count(DISTINCT doc_id) AS n_articles
FROM tokens JOIN long_enough USING (doc_id)
WHERE kept
GROUP BY word

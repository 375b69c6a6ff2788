WITH $tokens
SELECT doc_id, count(word)::INT AS n_words, (count(word) FILTER (listed))::INT AS n_in_dictionary,
       coalesce(list(word ORDER BY position) FILTER (kept), []) AS kept
FROM articles LEFT JOIN tokens USING (doc_id)
GROUP BY doc_id

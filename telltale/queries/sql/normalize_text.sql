SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(array_to_string($words, ' '), '') END AS normalized
FROM articles

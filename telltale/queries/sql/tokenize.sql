SELECT doc_id, $words AS items FROM articles

WITH $pages
SELECT shard, count(DISTINCT page_id) AS n_pages, count(*) AS n_texts, sum(length(text))::BIGINT AS n_chars
FROM revision_texts WHERE text <> ''
GROUP BY shard

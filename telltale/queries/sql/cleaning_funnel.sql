WITH $tokens,
per_article AS (
    SELECT articles.shard, doc_id, count(word) AS n_all, count(word) FILTER (listed) AS n_listed,
           count(word) FILTER (kept) AS n_kept, count(DISTINCT word) FILTER (kept) AS n_distinct
    FROM articles LEFT JOIN tokens USING (doc_id) GROUP BY ALL
)
SELECT shard, count(*) AS n_articles, count(*) FILTER (n_all = 0) AS n_wordless,
       count(*) FILTER (n_kept > 0) AS n_baskets, sum(n_all)::BIGINT AS n_words,
       sum(n_all - n_listed)::BIGINT AS n_unlisted, sum(n_listed - n_kept)::BIGINT AS n_stopped,
       sum(n_kept - n_distinct)::BIGINT AS n_repeats, sum(n_distinct)::BIGINT AS n_items
FROM per_article
GROUP BY shard

WITH RECURSIVE $baskets, $pages,
dump_words AS (
    SELECT (shard, page_no, revision_pos) AS place, unnest(words) AS item, generate_subscripts(words, 1) AS position
    FROM (SELECT *, $words AS words FROM revision_texts)
),
kept AS (FROM dump_words WHERE item IN (SELECT entry FROM dictionary_lines EXCEPT SELECT entry FROM stopword_lines)),
listed AS (SELECT entry AS item, min(line_no) AS line_no FROM feature_lines WHERE entry <> '' GROUP BY ALL),
features AS (
    SELECT item, line_no, row_number() OVER (ORDER BY line_no NULLS LAST, seen) AS feature_id
    FROM listed FULL JOIN (SELECT item, min((place, position)) AS seen FROM kept GROUP BY ALL) USING (item)
),
wanted AS (SELECT 10 AS k),
searched AS (
    SELECT 0 AS search, txn_id, items FROM baskets UNION ALL SELECT 0, NULL, list(DISTINCT item) FROM kept GROUP BY place
),
$greedy
SELECT step, item, round(entropy, 9) AS entropy,
       (SELECT count(txn_id) FROM searched) AS n_old_baskets,
       (SELECT count(*) - count(txn_id) FROM searched) AS n_new_baskets,
       (SELECT count(line_no) FROM features) AS n_old_features,
       (SELECT count(*) - count(line_no) FROM features) AS n_new_features
FROM greedy
WHERE step > 0

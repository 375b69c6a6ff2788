WITH RECURSIVE $baskets, $features,
wanted AS (SELECT 10 AS k),
searched AS (SELECT split_id AS search, txn_id, items FROM baskets),
$greedy
SELECT search AS split_id, step, item, round(entropy, 9) AS entropy, n_baskets
FROM greedy JOIN search_sizes USING (search)
WHERE step > 0

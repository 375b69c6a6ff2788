WITH RECURSIVE $baskets, $features,
wanted AS (SELECT 10 AS k),
searched AS (SELECT 0 AS search, txn_id, items FROM baskets),
$greedy
SELECT step, item, array_to_string(list_sort(chosen), ' ') AS itemset, round(entropy, 9) AS entropy
FROM greedy
WHERE step > 0

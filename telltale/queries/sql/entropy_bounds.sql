WITH RECURSIVE $baskets, $features,
wanted AS (SELECT 2 AS k),
$prefixes, $projections,
scored AS (SELECT set_id, round(ln(sum(n)) - sum(n * ln(n)) / sum(n), 9) AS entropy FROM cells GROUP BY ALL),
shares AS (
    SELECT item, count(txn_id) / (SELECT count(*) FROM baskets) AS p FROM features LEFT JOIN held USING (item) GROUP BY 1
)
SELECT array_to_string(list_sort(list_append(members, item)), ' ') AS itemset, max(entropy) AS lower_bound,
       round(min(entropy + IF(p IN (0, 1), 0, round(-p * ln(p) - (1 - p) * ln(1 - p), 9))), 9) AS upper_bound
FROM scored JOIN sets USING (set_id) JOIN shares ON NOT list_contains(members, item)
GROUP BY itemset

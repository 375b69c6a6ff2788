WITH RECURSIVE $baskets, $features,
wanted AS (SELECT 9 AS k),
$prefixes, $projections, $extensions,
proposals AS (
    SELECT array_to_string(list_sort(list_append(members, item)), ' ') AS itemset, max(entropy) AS entropy,
           IF(sum(n_splits) = (SELECT count(*) FROM search_sizes), 1, 2) AS phase
    FROM extensions JOIN sets USING (set_id) GROUP BY itemset
)
SELECT *, count(*) FILTER (phase = 2) OVER () AS n_recounted
FROM proposals
ORDER BY entropy DESC, phase DESC, itemset
LIMIT 1

WITH RECURSIVE $baskets, $features,
wanted AS (SELECT 10 AS k),
searched AS (SELECT 0 AS search, txn_id, items FROM baskets),
$greedy,
signed AS (
    SELECT txn_id,
           array_to_string(list_transform(chosen, lambda member: list_contains(items, member)::INT), '') AS signature
    FROM searched JOIN greedy USING (search) WHERE step = 10
)
SELECT txn_id, signature, count(*) OVER (PARTITION BY signature) AS cell_size FROM signed

WITH RECURSIVE
features AS (
    SELECT p_brand AS item, row_number() OVER (ORDER BY p_brand) AS feature_id
    FROM part WHERE p_brand <> '' GROUP BY p_brand
),
wanted AS (SELECT 10 AS k),
searched AS (
    SELECT 0 AS search, l_orderkey AS txn_id, list_distinct(list(p_brand)) AS items
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey GROUP BY l_orderkey
),
$greedy
SELECT step, item AS brand, round(entropy, 9) AS entropy, n_baskets
FROM greedy JOIN search_sizes USING (search)
WHERE step > 0

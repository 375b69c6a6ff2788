WITH $baskets, $features,
holders AS (SELECT feature_id, item, list_sort(list(txn_id)) AS ids FROM held JOIN features USING (item) GROUP BY ALL)
SELECT item, arg_min(item, feature_id) OVER alike AS leader, (count(*) OVER alike)::INT AS group_size,
       len(ids) AS n_baskets
FROM holders
WINDOW alike AS (PARTITION BY ids)
QUALIFY group_size > 1

WITH $baskets, $features,
known AS (SELECT txn_id, list_sort(list(feature_id)) AS ids FROM held JOIN features USING (item) GROUP BY txn_id)
SELECT txn_id, coalesce(ids, []) AS feature_ids, (len(items) - len(feature_ids))::INT AS n_unknown
FROM baskets LEFT JOIN known USING (txn_id)

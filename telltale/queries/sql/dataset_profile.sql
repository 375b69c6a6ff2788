WITH $baskets, $features,
known AS (SELECT txn_id, item FROM held JOIN features USING (item))
SELECT split_id, count(DISTINCT txn_id) AS n_baskets, count(*) FILTER (item IS NULL) AS n_featureless,
       count(item) AS n_occurrences, count(DISTINCT item) AS n_features_seen,
       (SELECT count(*) FROM baskets) AS total_baskets, (SELECT count(*) FROM features) AS total_features
FROM baskets LEFT JOIN known USING (txn_id)
GROUP BY split_id

WITH $baskets, $features,
known AS (
    SELECT txn_id, string_agg(item, ' ' ORDER BY item) AS shown, count(*) AS size
    FROM held JOIN features USING (item) GROUP BY txn_id
)
SELECT coalesce(shown, '') AS projection, coalesce(size, 0)::INT AS n_members, count(*) AS weight,
       min(txn_id) AS first_txn_id
FROM baskets LEFT JOIN known USING (txn_id)
GROUP BY ALL

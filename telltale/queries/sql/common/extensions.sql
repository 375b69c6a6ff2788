present AS (
    SELECT set_id, projection, item, count(*) AS n_with FROM projections JOIN held USING (txn_id) GROUP BY ALL
),
contingency AS (
    SELECT set_id, feature_id, item, projection, coalesce(n_with, 0) AS n_with, n - coalesce(n_with, 0) AS n_without
    FROM sets
    JOIN cells USING (set_id)
    JOIN features ON NOT list_contains(members, features.item)
    LEFT JOIN present USING (set_id, projection, item)
),
extensions AS (
    SELECT set_id, feature_id, item,
           round(ln(sum(n_with + n_without))
                 - sum(n_with * ln(greatest(n_with, 1)) + n_without * ln(greatest(n_without, 1)))
                   / sum(n_with + n_without), 9) AS entropy
    FROM contingency GROUP BY ALL
)

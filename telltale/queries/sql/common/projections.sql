projections AS (
    SELECT txn_id, split_id, made_at, set_id,
           coalesce(array_to_string(list_filter(members, lambda item: list_contains(items, item)), ' '), '')
               AS projection
    FROM baskets, sets
),
cells AS (SELECT set_id, projection, count(*) AS n FROM projections GROUP BY ALL)

WITH $baskets, $candidates, $projections,
distinct_sets AS (SELECT members, min(set_id) AS set_id FROM sets GROUP BY members)
SELECT coalesce(array_to_string(members, ' '), '') AS itemset, projection, count(*) AS n,
       count(DISTINCT split_id) AS n_splits
FROM projections JOIN distinct_sets USING (set_id)
GROUP BY members, projection

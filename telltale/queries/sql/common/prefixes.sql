-- The distinct sets that the splits find alone, as sets(set_id, members, n_splits).
searched AS (SELECT split_id AS search, txn_id, items FROM baskets),
$greedy,
sets AS (
    SELECT min(search) AS set_id, list_sort(chosen) AS members, count(*) AS n_splits
    FROM greedy WHERE step = (SELECT k FROM wanted) GROUP BY members
)

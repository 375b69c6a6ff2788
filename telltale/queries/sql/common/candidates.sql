sets AS (
    SELECT set_id, list_sort(list_distinct(list_filter(coalesce(members, []), lambda item: item <> ''))) AS members
    FROM candidate_sets
)

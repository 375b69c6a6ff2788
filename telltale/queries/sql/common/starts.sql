sets AS (
    SELECT start_id AS set_id,
           list_sort(list_distinct(list_filter(coalesce(members, []), lambda item: item <> ''))) AS members
    FROM start_sets
)

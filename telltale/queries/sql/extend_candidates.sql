WITH $candidates, $features,
grown AS (
    SELECT list_sort(list_append(members, item)) AS members
    FROM (SELECT DISTINCT members FROM sets) JOIN features ON NOT list_contains(members, item)
)
SELECT array_to_string(members, ' ') AS itemset, len(members)::INT AS n_members, count(*)::INT AS n_parents
FROM grown
GROUP BY members

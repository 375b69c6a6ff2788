WITH $candidates,
masks AS (SELECT set_id, members, unnest(range(1, (1 << len(members)) - 1)) AS mask FROM sets WHERE len(members) <= 13),
subsets AS (SELECT set_id, list_filter(members, lambda item, i: (mask >> (i - 1)) & 1 = 1) AS kept FROM masks)
SELECT set_id, array_to_string(kept, ' ') AS subset, len(kept)::INT AS n_members FROM subsets

WITH $candidates
SELECT coalesce(array_to_string(members, ' '), '') AS line, count(*) AS n_lines FROM sets GROUP BY line

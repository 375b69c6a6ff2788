WITH $baskets, $candidates, $projections
SELECT set_id, len(members)::INT AS n_members, count(*) AS n_cells,
       round(greatest(ln(sum(n)) - sum(n * ln(n)) / sum(n), 0), 9) AS entropy
FROM cells JOIN sets USING (set_id)
GROUP BY set_id, members

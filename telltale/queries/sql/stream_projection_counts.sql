WITH $baskets, $candidates, $projections
SELECT set_id, projection, count(*) AS n, max(made_at) AS last_seen FROM projections GROUP BY ALL

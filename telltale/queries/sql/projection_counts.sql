WITH $baskets, $candidates, $projections
SELECT set_id, projection, n FROM cells

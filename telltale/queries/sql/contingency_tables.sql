WITH $baskets, $features, $starts, $projections, $extensions
SELECT set_id AS start_id, item, projection, n_with, n_without FROM contingency

WITH $baskets, $features, $starts, $projections, $extensions
SELECT set_id AS start_id, feature_id, item, entropy FROM extensions

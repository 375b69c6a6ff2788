WITH $baskets, $features, $starts, $projections, $extensions
SELECT set_id AS start_id, (row_number() OVER (PARTITION BY set_id ORDER BY entropy DESC, feature_id))::INT AS rank_no,
       item, entropy
FROM extensions
QUALIFY rank_no <= 10

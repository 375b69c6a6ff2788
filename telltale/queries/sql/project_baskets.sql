WITH $baskets, $starts, $projections
SELECT txn_id, set_id AS start_id, projection FROM projections

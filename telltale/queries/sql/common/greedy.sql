-- Greedy search over searched(search, txn_id, items), for as many steps as wanted(k) says.
search_sizes AS (SELECT search, count(*) AS n_baskets FROM searched GROUP BY ALL),
greedy(search, step, item, chosen, entropy) AS (
    SELECT search, 0, NULL::VARCHAR, []::VARCHAR[], 0::DOUBLE FROM search_sizes
    UNION ALL (
        WITH running AS (SELECT search, step, chosen, entropy FROM greedy WHERE step < (SELECT k FROM wanted)),
        placed AS (
            SELECT search, items, list_filter(chosen, lambda member: list_contains(items, member)) AS cell,
                   count(*) OVER (PARTITION BY search, cell) AS n
            FROM searched JOIN running USING (search)
        ),
        counted AS (
            SELECT search, cell, n, item, count(*) AS c
            FROM (SELECT search, cell, n, unnest(items) AS item FROM placed) GROUP BY ALL
        ),
        gains AS (
            SELECT search, item, sum(c * ln(n / c) + (n - c) * ln(n / (n - c))) AS nats
            FROM counted WHERE c < n GROUP BY ALL
        )
        SELECT search, step + 1, item, list_append(chosen, item), entropy + coalesce(nats, 0) / n_baskets AS score
        FROM running
        JOIN search_sizes USING (search)
        JOIN features ON NOT list_contains(chosen, features.item)
        LEFT JOIN gains USING (search, item)
        QUALIFY row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, feature_id) = 1
    )
)

WITH RECURSIVE $baskets, $features,
wanted AS (SELECT 5 AS k),
dated AS (SELECT txn_id, items, date_trunc('month', make_timestamp(epoch_us(made_at))) AS month FROM baskets),
searched AS (
    SELECT search, txn_id, items
    FROM dated JOIN (SELECT DISTINCT month AS search FROM dated) ON date_diff('month', month, search) BETWEEN 0 AND 2
),
$greedy
SELECT strftime(search, '%Y-%m') AS last_month, step, item, round(entropy, 9) AS entropy, n_baskets
FROM greedy JOIN search_sizes USING (search)
WHERE step > 0

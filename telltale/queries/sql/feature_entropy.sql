WITH $baskets, $features,
shares AS (
    SELECT feature_id, item, count(txn_id) AS n_baskets, n_baskets / (SELECT count(*) FROM baskets) AS p
    FROM features LEFT JOIN held USING (item) GROUP BY feature_id, item
)
SELECT feature_id, item, n_baskets,
       CASE WHEN p IN (0, 1) THEN 0 ELSE round(-p * ln(p) - (1 - p) * ln(1 - p), 9) END AS entropy,
       row_number() OVER (ORDER BY entropy DESC, feature_id) AS rank_no
FROM shares

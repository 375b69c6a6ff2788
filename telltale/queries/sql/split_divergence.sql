WITH $baskets, $candidates, $projections,
shares AS (
    SELECT split_id, set_id, projection, count(*) AS in_split,
           in_split / sum(in_split) OVER (PARTITION BY split_id, set_id) AS p
    FROM projections GROUP BY split_id, set_id, projection
)
SELECT split_id, set_id, sum(in_split)::BIGINT AS n_baskets, round(abs(sum(p * ln(p))), 9) AS entropy,
       round(greatest(sum(p * ln(p * (SELECT count(*) FROM baskets) / n)), 0), 9) AS divergence
FROM shares JOIN cells USING (set_id, projection)
GROUP BY split_id, set_id

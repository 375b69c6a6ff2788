WITH $baskets, $candidates, $projections,
weekly AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(made_at)))::DATE AS week_start, set_id, projection, count(*) AS n
    FROM projections WHERE made_at IS NOT NULL GROUP BY ALL
)
SELECT week_start, set_id, sum(n)::BIGINT AS n_baskets,
       round(greatest(ln(sum(n)) - sum(n * ln(n)) / sum(n), 0), 9) AS entropy
FROM weekly
GROUP BY ALL

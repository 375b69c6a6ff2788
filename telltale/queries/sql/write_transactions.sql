WITH $features,
pieces AS (SELECT txn_id, string_split(line, ' ') AS parts FROM basket_lines),
firsts AS (
    SELECT txn_id, item, min(position) AS position
    FROM (SELECT txn_id, unnest(parts) AS item, generate_subscripts(parts, 1) AS position FROM pieces)
    JOIN features USING (item) GROUP BY ALL
)
SELECT line, count(*) AS n_lines
FROM (SELECT string_agg(item, ' ' ORDER BY position) AS line FROM firsts GROUP BY txn_id)
GROUP BY line

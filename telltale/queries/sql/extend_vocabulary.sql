WITH $features,
pieces AS (SELECT txn_id, string_split(line, ' ') AS parts FROM basket_lines),
occurrences AS (SELECT txn_id, unnest(parts) AS item, generate_subscripts(parts, 1) AS position FROM pieces)
SELECT feature_id, item, false AS is_new FROM features
UNION ALL
SELECT (SELECT count(*) FROM features) + row_number() OVER (ORDER BY min((txn_id, position))) - 1, item, true
FROM occurrences ANTI JOIN features USING (item)
WHERE item <> ''
GROUP BY item

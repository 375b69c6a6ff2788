SELECT txn_id, item, count(*)::INT AS n
FROM (SELECT txn_id, unnest(string_split(line, ' ')) AS item FROM basket_lines)
WHERE item <> '' AND item NOT IN (SELECT entry FROM feature_lines)
GROUP BY ALL

WITH pieces AS (SELECT txn_id, string_split(coalesce(line, ''), ' ') AS parts FROM basket_lines)
SELECT row_number() OVER (ORDER BY txn_id) - 1 AS line_no,
       list_filter(parts, lambda item, i: item <> '' AND list_position(parts, item) = i) AS items,
       len(items)::INT AS n_items
FROM pieces

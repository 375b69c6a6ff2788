baskets AS (
    SELECT txn_id, split_id, made_at,
           list_distinct(list_filter(string_split(coalesce(line, ''), ' '), lambda item: item <> '')) AS items
    FROM basket_lines
),
held AS (SELECT txn_id, split_id, unnest(items) AS item FROM baskets)

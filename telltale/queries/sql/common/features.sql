features AS (
    SELECT entry AS item, row_number() OVER (ORDER BY min(line_no)) - 1 AS feature_id
    FROM feature_lines WHERE entry <> '' GROUP BY entry
)

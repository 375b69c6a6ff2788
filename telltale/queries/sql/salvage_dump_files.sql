-- Holds where no broken page has a whole one inside it.
WITH $pages,
runs AS (SELECT *, count_if(is_sound) OVER (PARTITION BY shard ORDER BY page_no) AS n_sound FROM checked_pages),
pieces AS (
    SELECT shard, is_sound AS is_intact, min(page_no) AS page_no,
           trim(string_agg(page_xml, chr(10) ORDER BY page_no), ' ' || chr(9) || chr(10) || chr(13)) AS text
    FROM runs GROUP BY shard, is_sound, n_sound
)
SELECT shard, row_number() OVER (PARTITION BY shard ORDER BY page_no) - 1 AS piece_no, is_intact,
       length(text) AS n_chars, md5(text) AS digest
FROM pieces WHERE text <> ''

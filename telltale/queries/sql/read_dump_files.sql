WITH $pages
SELECT shard, page_id, revision_pos, text FROM revision_texts WHERE text <> ''

"""Reference queries in plain DuckDB SQL, used to validate the Spark plans on small tables."""

CHAT_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
        row_number() OVER in_order AS place, speaker IS DISTINCT FROM lag(speaker) OVER in_order AS opens
    FROM conversations
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, coalesce(role, ''), coalesce(text, ''))
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY place)) AS turns_sha256,
    sum(IF(speaker = 'assistant', length(said), 0))::BIGINT AS loss_chars,
    sha256(string_agg(IF(speaker = 'assistant', said, ''), '' ORDER BY place)) AS loss_sha256,
    sum(length(regexp_replace(said, '<([|\\])', '<\\\1', 'g'))
        + IF(opens, length('<|im_start|><|im_end|>' || speaker) + 2, length('<|im_sep|>')))::BIGINT AS formatted_chars
FROM turns GROUP BY conv_id
"""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS gram
    FROM placed QUALIFY place <= greatest(n_words - 5, 0)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(gram) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y ON x.gram = y.gram AND x.doc_id != y.doc_id GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, size
"""

IMPORTANCE_RANKS_SQL = r"""
WITH crc_table AS (
    SELECT list_transform(range(256), lambda byte: list_reduce(
        range(8), lambda crc, bit: xor(crc >> 1, IF(crc & 1 = 1, 3988292384, 0)), byte
    )) AS entries
), words AS MATERIALIZED (
    SELECT doc_id, in_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (SELECT doc_id, false AS in_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
), hashed AS (
    SELECT word, xor(list_reduce(
        list_transform(regexp_extract_all(hex(word), '..'), lambda byte: ('0x' || byte)::BIGINT),
        lambda crc, byte: xor(crc >> 8, entries[(xor(crc, byte) & 255) + 1]), 4294967295
    ), 4294967295) % 10000 AS bucket
    FROM (SELECT DISTINCT word, (FROM crc_table) AS entries FROM words)
), features AS MATERIALIZED (
    SELECT doc_id, in_target, bucket FROM words JOIN hashed USING (word)
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count_if(in_target)::DOUBLE AS t, count(*) - t AS s FROM features GROUP BY bucket)
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296
        )))::BIGINT AS score
    FROM documents LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id) GROUP BY doc_id
), placed AS (
    SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id) AS place,
        count_if(n_features >= 20) OVER () // 10 AS quota
    FROM scored
)
SELECT doc_id, n_features, weight, score, IF(place <= quota, place, NULL) AS rank FROM placed
"""

UNREPEATED_WORDS_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), windows AS (
    SELECT doc_id, place, word, IF(place + 35 <= size, md5_number(string_agg(word, ' ') OVER ahead), NULL) AS gram
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), covered AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM (SELECT *, count(gram) OVER (PARTITION BY gram) > 1 AS repeats FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

FILTER_STEPS_SQL = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, list_filter([
        IF(len(words) < 100, 'A', NULL),
        IF(100 * len(list_distinct(words)) < 80 * len(words), 'B', NULL),
        IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', NULL),
        IF(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), tried AS (
    SELECT *, instr(filter_order, letter)::INT AS step, list_contains(failed, letter) AS fails,
        list_has_any(failed, string_split(filter_order, '')[: step - 1]) AS gone
    FROM judged, orders, letters WHERE length(filter_order) = 5
)
SELECT part, filter_order, step, count(*) FILTER (NOT fails AND NOT gone) AS kept,
    count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
    count(*) FILTER (failed = [letter]) AS unique_fails,
    count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
    count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM tried GROUP BY part, filter_order, step, letter
"""

-- Dump pages, sound if their tags match and no bare < or & is left, and the decoded texts of their revisions.
markup AS (
    SELECT *, regexp_replace(page_xml, '(?s)<!\[CDATA\[.*?\]\]>|<\w[^<>]*/>', '', 'g') AS bare
    FROM dump_pages WHERE page_xml IS NOT NULL
),
checked_pages AS (
    SELECT shard, page_no, page_xml,
           regexp_full_match(bare, '<page>(</?\w[^<>]*>|&(lt|gt|amp|quot|apos|#\w+);|[^<&])*</page>')
           AND list_reduce(regexp_extract_all(bare, '</?\w+'), lambda open, tag: IF(
               tag[2] = '/' AND suffix(open, '<' || tag[3:]), left(open, 1 - length(tag)), open || tag
           ), '') = '' AS is_sound
    FROM markup
),
revisions AS (
    SELECT shard, page_no, regexp_extract(page_xml, '<id>([^<]*)', 1)::BIGINT AS page_id,
           generate_subscripts(string_split(page_xml, '<revision>')[2:], 1) - 1 AS revision_pos,
           unnest(string_split(regexp_replace(page_xml, '\r\n?', chr(10), 'g'), '<revision>')[2:]) AS revision
    FROM checked_pages WHERE is_sound
),
revision_texts AS (
    SELECT * EXCLUDE (revision), trim(array_to_string(list_transform(
        regexp_extract_all(
            regexp_extract(revision, '(?s)<text[^>]*>(.*)</text>', 1), '(?s)<!\[CDATA\[.*?\]\]>|&#?\w+;|[^<&]+'
        ),
        lambda part: CASE
            WHEN part[1] = '<' THEN part[10:-4]
            WHEN part[:2] = '&#' THEN chr(('0' || part[3:-2])::INT)
            WHEN part[1] = '&' THEN MAP {'lt': '<', 'gt': '>', 'amp': '&', 'quot': '"', 'apos': ''''}[part[2:-2]]
            ELSE part
        END
    ), ''), ' ' || chr(9) || chr(10) || chr(13)) AS text
    FROM revisions
)

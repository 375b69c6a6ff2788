list_filter(
    regexp_split_to_array(
        lower(trim(regexp_replace(coalesce(text, ''), '[^a-zA-Z0-9\x09-\x0d ]', '', 'g'),
                   ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))),
        '[ \x0a]'),
    lambda word: word <> '')

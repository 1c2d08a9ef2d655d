-- ws: the 29 whitespace code points stripped from keys (U+0009-000D, U+001C-0020, U+0085,
-- U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000).
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
        || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
        || chr(8239) || chr(8287) || chr(12288) AS chars
),
keyed AS (
    SELECT *, nullif(trim(raw_value, (SELECT chars FROM ws)), '') AS _key FROM event_staging
)
-- Every staged event with the stand-in label text of its stripped raw value ('[]' for a null key).
SELECT * EXCLUDE (_key),
       CASE WHEN _key IS NULL THEN '[]'
            ELSE coalesce('[' || array_to_string(list_transform(list_transform(string_split(_key, ' dan '), lambda p: upper(regexp_extract(p, '([^\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1))), lambda x: coalesce(to_json(x)::VARCHAR, 'null')), ', ') || ']', '[]') END AS raw_value_categorized
FROM keyed

-- ws: the 29 whitespace code points stripped from keys (U+0009-000D, U+001C-0020, U+0085,
-- U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000).
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
        || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
        || chr(8239) || chr(8287) || chr(12288) AS chars
),
dictionary AS (
    SELECT raw_value, arg_max(labels, (labelled_at, batch_index, entry_id)) AS labels
    FROM label_dictionary
    WHERE column_name = 'package_name'
    GROUP BY raw_value
)
-- Every package row with the stored label text of its stripped package name ('[]' without one).
SELECT p.*, coalesce('[' || array_to_string(list_transform(d.labels, lambda x: coalesce(to_json(x)::VARCHAR, 'null')), ', ') || ']', '[]') AS package_name_categorized
FROM tender_packages p
LEFT JOIN dictionary d ON d.raw_value = nullif(trim(p.package_name, (SELECT chars FROM ws)), '')

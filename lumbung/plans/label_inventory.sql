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
    WHERE column_name = 'raw_value'
    GROUP BY raw_value
),
key_rows AS (
    SELECT k, count(*) AS n
    FROM (SELECT nullif(trim(raw_value, (SELECT chars FROM ws)), '') AS k FROM event_staging)
    WHERE k IS NOT NULL
    GROUP BY k
),
key_labels AS (
    SELECT DISTINCT k, n, label
    FROM (SELECT kr.k, kr.n, unnest(d.labels) AS label FROM key_rows kr JOIN dictionary d ON d.raw_value = kr.k)
    WHERE trim(label, (SELECT chars FROM ws)) <> ''
)
-- Each label of the event keys: distinct keys and event rows that carry it.
SELECT label, count(*) AS "values", sum(n)::BIGINT AS "rows"
FROM key_labels
GROUP BY label

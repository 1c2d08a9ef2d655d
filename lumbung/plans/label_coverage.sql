-- ws: the 29 whitespace code points stripped from keys (U+0009-000D, U+001C-0020, U+0085,
-- U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000).
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
        || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
        || chr(8239) || chr(8287) || chr(12288) AS chars
),
dictionary AS (
    SELECT column_name, raw_value, arg_max(labels, (labelled_at, batch_index, entry_id)) AS labels
    FROM label_dictionary
    GROUP BY column_name, raw_value
),
usable AS (
    SELECT DISTINCT column_name, raw_value
    FROM (SELECT column_name, raw_value, unnest(labels) AS label FROM dictionary)
    WHERE trim(label, (SELECT chars FROM ws)) <> ''
),
keyed AS (
    SELECT 'event_staging' AS table_name, 'raw_value' AS column_name,
           nullif(trim(raw_value, (SELECT chars FROM ws)), '') AS k
    FROM event_staging
    UNION ALL
    SELECT 'tender_packages', 'package_name', nullif(trim(package_name, (SELECT chars FROM ws)), '')
    FROM tender_packages
),
marked AS (
    SELECT keyed.table_name, keyed.column_name, keyed.k, usable.raw_value IS NOT NULL AS labelled
    FROM keyed LEFT JOIN usable ON usable.column_name = keyed.column_name AND usable.raw_value = keyed.k
)
-- Per target column: all rows, keyed rows, rows with usable labels, distinct and labelled keys.
SELECT
    table_name,
    column_name,
    count(*) AS "rows",
    count(k) AS keyed_rows,
    count(*) FILTER (WHERE labelled) AS labelled_rows,
    count(DISTINCT k) AS distinct_keys,
    count(DISTINCT k) FILTER (WHERE labelled) AS labelled_keys
FROM marked
GROUP BY table_name, column_name

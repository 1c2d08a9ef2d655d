-- ws: the 29 whitespace code points stripped from keys (U+0009-000D, U+001C-0020, U+0085,
-- U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000).
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
        || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
        || chr(8239) || chr(8287) || chr(12288) AS chars
),
keys AS (
    SELECT 'tender_packages' AS table_name, 'package_name' AS column_name,
        nullif(trim(package_name, (SELECT chars FROM ws)), '') AS raw_value
    FROM tender_packages
    UNION ALL
    SELECT 'tender_packages', 'supplier_name', nullif(trim(supplier_name, (SELECT chars FROM ws)), '') FROM tender_packages
    UNION ALL
    SELECT 'tender_packages', 'status', nullif(trim(status, (SELECT chars FROM ws)), '') FROM tender_packages
    UNION ALL
    SELECT 'tender_packages', 'note', nullif(trim(note, (SELECT chars FROM ws)), '') FROM tender_packages
    UNION ALL
    SELECT 'event_staging', 'raw_value', nullif(trim(raw_value, (SELECT chars FROM ws)), '') FROM event_staging
),
targets AS (
    SELECT DISTINCT table_name, column_name FROM keys
),
per_column AS (
    SELECT t.table_name, t.column_name, count(DISTINCT k.raw_value)::BIGINT AS distinct_values
    FROM targets t LEFT JOIN keys k ON k.table_name = t.table_name AND k.column_name = t.column_name
    GROUP BY t.table_name, t.column_name
)
-- Model completions per target at batch size 100: one per batch at best, 4 tries of up to
-- 2 completions under fail-fast, one try of up to 2 completions under best-effort.
SELECT table_name, column_name, distinct_values,
    ((distinct_values + 99) // 100)::BIGINT AS batches,
    ((distinct_values + 99) // 100)::BIGINT AS min_completions,
    (8 * ((distinct_values + 99) // 100))::BIGINT AS max_completions_fail_fast,
    (2 * ((distinct_values + 99) // 100))::BIGINT AS max_completions_best_effort
FROM per_column

-- ws: the 29 whitespace code points stripped from keys (U+0009-000D, U+001C-0020, U+0085,
-- U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000).
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)
        || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
        || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
        || chr(8239) || chr(8287) || chr(12288) AS chars
),
keys AS (
    SELECT package_id, 'package_name' AS column_name, package_name AS raw_value,
           nullif(trim(package_name, (SELECT chars FROM ws)), '') AS value_key
    FROM tender_packages
    UNION ALL
    SELECT package_id, 'supplier_name', supplier_name, nullif(trim(supplier_name, (SELECT chars FROM ws)), '')
    FROM tender_packages
    UNION ALL
    SELECT package_id, 'status', status, nullif(trim(status, (SELECT chars FROM ws)), '') FROM tender_packages
)
-- One row per package and text target whose stripped value is not empty: original value and key.
SELECT package_id, column_name, raw_value, value_key FROM keys WHERE value_key IS NOT NULL

-- One row per stored (column_name, raw_value): labels and entry id of the latest entry
-- (greatest labelled_at, then batch_index, then entry_id) and the number of entries.
SELECT
    column_name,
    raw_value,
    arg_max(labels, (labelled_at, batch_index, entry_id)) AS labels,
    arg_max(entry_id, (labelled_at, batch_index, entry_id)) AS entry_id,
    count(*) AS versions
FROM label_dictionary
GROUP BY column_name, raw_value

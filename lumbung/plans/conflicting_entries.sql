-- Stored pairs whose entries carry at least two different label arrays.
SELECT
    column_name,
    raw_value,
    count(*) AS versions,
    count(DISTINCT labels) AS label_sets,
    arg_max(labels, (labelled_at, batch_index, entry_id)) AS winning_labels,
    count(DISTINCT run_id) AS runs
FROM label_dictionary
GROUP BY column_name, raw_value
HAVING count(DISTINCT labels) >= 2

-- Each stored entry's labels in delivery text form: JSON strings joined by ', ' inside [ ].
SELECT entry_id, coalesce('[' || array_to_string(list_transform(labels, lambda x: coalesce(to_json(x)::VARCHAR, 'null')), ', ') || ']', '[]') AS labels_json
FROM label_dictionary

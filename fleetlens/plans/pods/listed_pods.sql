-- The pod listing with its labels as text.
SELECT *,
    coalesce(array_to_string(
        [e.key || '=' || coalesce(e.value, 'None') FOR e IN list_sort(map_entries(labels))], ','
    ), '') AS label_text
FROM pods

SELECT DISTINCT unnest(['parquet', 'orc', 'json', 'csv']) AS file_format,
    * REPLACE (CASE WHEN user_labels IS NOT NULL THEN coalesce(array_to_string([
        e.key || '=' || coalesce(e.value, 'None') FOR e IN list_sort(map_entries(user_labels))
    ], ','), '') END AS user_labels)
FROM submissions

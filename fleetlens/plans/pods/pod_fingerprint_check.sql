-- uses: requests
SELECT pod_id, namespace, pod_name, labels['deterministic_pod_id'] AS stored_fingerprint,
    left(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(coalesce(array_to_string([
        e.key || '-' || coalesce(e.value, 'None')
        FOR e IN list_sort(map_entries(labels)) IF e.key <> 'deterministic_pod_id'
    ], ''), ''))), 8) AS fingerprint,
    CASE WHEN stored_fingerprint IS NULL THEN 'FINGERPRINT_REMOVED'
        WHEN fingerprint = stored_fingerprint
            OR list_sort(map_entries(labels)) IN (SELECT list_sort(label_list) FROM requests)
        THEN 'INTACT' ELSE 'EDITED' END AS status
FROM pods
WHERE labels['deterministic_pod_id'] IS NOT NULL OR labels['spark-role'] = 'driver'

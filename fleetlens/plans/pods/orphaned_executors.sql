SELECT e.pod_id, e.namespace, e.pod_name, e.labels['application_name'] AS application_name,
    CASE WHEN application_name IS NULL THEN 'NO_LABEL' WHEN d.pod_id IS NULL THEN 'DRIVER_GONE'
        ELSE 'DRIVER_FINISHED' END AS reason,
    d.pod_id AS driver_pod_id
FROM pods e
LEFT JOIN pods d ON d.namespace = e.namespace AND d.pod_name = e.labels['application_name']
WHERE e.labels['spark-role'] = 'executor'
    AND coalesce(e.phase, '') NOT IN ('Failed', 'Succeeded')
    AND (d.pod_id IS NULL OR d.phase IN ('Failed', 'Succeeded'))

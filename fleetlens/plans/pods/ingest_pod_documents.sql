WITH parsed AS (
    SELECT DISTINCT change_id, change_type,
        CASE WHEN json_valid(document) THEN document END::JSON AS pod
    FROM pod_changes
), judged AS (
    SELECT change_id,
        CASE
            WHEN change_type NOT IN ('ADDED', 'MODIFIED', 'DELETED') THEN 'SKIPPED'
            WHEN json_type(pod) IS DISTINCT FROM 'OBJECT' THEN 'MALFORMED'
            WHEN coalesce(pod ->> '$.metadata.namespace', '') = ''
                OR coalesce(pod ->> '$.metadata.name', '') = '' THEN 'NO_KEY'
            ELSE 'OK'
        END AS status,
        CASE WHEN status = 'OK' THEN pod END AS usable
    FROM parsed
)
SELECT change_id, status,
    usable ->> '$.metadata.namespace' AS namespace,
    usable ->> '$.metadata.name' AS pod_name,
    (usable ->> '$.metadata.creationTimestamp')::TIMESTAMPTZ AS created_at,
    usable ->> '$.status.phase' AS phase,
    usable ->> '$.spec.containers[0].image' AS image,
    CASE WHEN status = 'OK' THEN coalesce(array_to_string([
        e.key || '=' || coalesce(e.value, 'None')
        FOR e IN list_sort(map_entries((usable -> '$.metadata.labels')::MAP(VARCHAR, VARCHAR)))
    ], ','), '') END AS labels,
    CASE WHEN status = 'OK' THEN len([
        code FOR code IN (usable ->> '$.status.containerStatuses[*].state.terminated.exitCode')
        IF code::HUGEINT <> 0
    ])::INTEGER END AS failed_containers
FROM judged

-- uses: listed_pods, ingest_pod_documents
WITH states AS (
    SELECT namespace, pod_name, created_at, phase, image, label_text AS labels,
        NULL::BIGINT AS last_change_id, 'LISTED' AS change_type
    FROM listed_pods
    UNION ALL
    SELECT namespace, pod_name, created_at, phase, image, labels, change_id, change_type
    FROM ingest_pod_documents JOIN pod_changes USING (change_id)
    WHERE status = 'OK'
)
SELECT * EXCLUDE (change_type)
FROM states
QUALIFY change_type <> 'DELETED' AND row_number() OVER (
    PARTITION BY namespace, pod_name ORDER BY last_change_id DESC NULLS LAST
) = 1

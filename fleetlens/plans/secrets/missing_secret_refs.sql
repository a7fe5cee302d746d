-- uses: secret_references
SELECT submission_id, secret_name, namespace,
    CASE WHEN count(secret_id) = 0 THEN 'UNKNOWN'
        WHEN bool_and(created_at > submitted_at) THEN 'NOT_YET_CREATED'
        ELSE 'DELETED' END AS reason,
    max(c.deleted_at) FILTER (created_at <= submitted_at) AS deleted_at
FROM secret_references LEFT JOIN secret_catalog c USING (namespace, secret_name)
GROUP BY submission_id, secret_name, namespace
HAVING count(*) FILTER (
    created_at <= submitted_at AND (c.deleted_at IS NULL OR c.deleted_at > submitted_at)
) = 0

-- uses: secret_references
SELECT secret_id, c.namespace, c.secret_name, count(submission_id) AS submission_count,
    count(DISTINCT application_name) AS application_count, max(submitted_at) AS last_used_at,
    deleted_at IS NULL AND submission_count = 0 AS unused
FROM secret_catalog c
LEFT JOIN secret_references r
    ON r.namespace = c.namespace AND r.secret_name = c.secret_name
    AND submitted_at >= created_at AND submitted_at < coalesce(deleted_at, 'infinity')
GROUP BY secret_id, c.namespace, c.secret_name, deleted_at

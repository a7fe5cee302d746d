-- uses: requests, admission_errors
WITH first_failures AS (
    FROM attempts
    WHERE verb IN ('list', 'create') AND NOT ok
    QUALIFY row_number() OVER (
        PARTITION BY submission_id ORDER BY attempted_at, call_id, attempt
    ) = 1
), creations AS (
    SELECT submission_id, namespace, pod_name, attempted_at
    FROM attempts JOIN requests USING (submission_id)
    WHERE verb = 'create' AND ok
)
SELECT f.submission_id, r.namespace, r.pod_name, call_id, verb, attempted_at AS failed_at,
    http_status, f.error,
    CASE WHEN http_status = 409 THEN 'NAME_TAKEN' WHEN http_status IN (400, 422) THEN 'REFUSED'
        WHEN http_status IS NULL THEN 'NO_ANSWER' ELSE 'API_ERROR' END AS cause,
    (SELECT coalesce(string_agg(DISTINCT field, ',' ORDER BY field), '')
        FROM admission_errors e WHERE e.submission_id = f.submission_id) AS bad_fields,
    (SELECT c.submission_id FROM creations c
        WHERE f.http_status = 409 AND c.namespace = r.namespace AND c.pod_name = r.pod_name
            AND c.submission_id <> f.submission_id AND c.attempted_at <= f.attempted_at
        ORDER BY c.attempted_at DESC, c.submission_id DESC LIMIT 1) AS last_creator_id
FROM first_failures f LEFT JOIN requests r USING (submission_id)

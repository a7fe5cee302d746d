-- uses: requests, lookup_unique
SELECT submission_id, namespace,
    CASE
        WHEN status = 'AMBIGUOUS' THEN 'AMBIGUOUS'
        WHEN status = 'FOUND' THEN 'REUSE'
        WHEN EXISTS (FROM pods WHERE pods.namespace = r.namespace AND pods.pod_name = r.pod_name)
            THEN 'CONFLICT'
        WHEN row_number() OVER claims = 1 THEN 'CREATE'
        WHEN list_has_all(first(label_list) OVER claims, label_list) THEN 'REUSE'
        ELSE 'CONFLICT'
    END AS action,
    CASE status WHEN 'FOUND' THEN lookup_unique.pod_name WHEN 'ABSENT' THEN r.pod_name END
        AS pod_name
FROM requests r JOIN lookup_unique USING (submission_id)
WINDOW claims AS (PARTITION BY namespace, r.pod_name, status ORDER BY submission_id)

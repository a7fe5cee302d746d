-- uses: run_outcomes, requests, lookup_unique
WITH decided AS (
    SELECT run_id, outcome, q.pod_name AS wanted, l.pod_name AS matched,
        (SELECT max(seq) FROM observations o WHERE o.run_id = r.run_id) AS last_seq,
        CASE
            WHEN EXISTS (
                FROM run_outcomes later
                WHERE later.namespace = r.namespace AND later.pod_name = r.pod_name
                    AND later.wait_started_at > r.wait_started_at
            ) THEN 'SUPERSEDED'
            WHEN q.submission_id IS NULL THEN 'NO_REQUEST'
            WHEN status = 'AMBIGUOUS' THEN 'AMBIGUOUS'
            WHEN status = 'FOUND' THEN 'REATTACH'
            WHEN EXISTS (FROM pods p WHERE p.namespace = q.namespace AND p.pod_name = q.pod_name)
                THEN 'CONFLICT'
            ELSE 'RECREATE'
        END AS action
    FROM run_outcomes r
    LEFT JOIN requests q ON q.submission_id = run_id
    LEFT JOIN lookup_unique l ON l.submission_id = run_id
    WHERE outcome IN ('PENDING', 'RUNNING')
)
SELECT run_id, outcome, last_seq, action,
    CASE action WHEN 'REATTACH' THEN matched WHEN 'RECREATE' THEN wanted END AS target_pod
FROM decided

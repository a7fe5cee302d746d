-- Get-or-create for the requests without a run, against the pods that cleanup leaves.
-- uses: requests, run_outcomes, match_selectors, purge_completed
WITH matches AS (
    SELECT submission_id, count(*) AS match_count
    FROM match_selectors SEMI JOIN purge_completed USING (pod_id)
    GROUP BY submission_id
)
SELECT submission_id,
    CASE
        WHEN match_count > 1 THEN 'AMBIGUOUS'
        WHEN match_count = 1 THEN 'REUSE'
        WHEN EXISTS (
            FROM purge_completed p WHERE p.namespace = r.namespace AND p.pod_name = r.pod_name
        ) THEN 'CONFLICT'
        WHEN row_number() OVER claims = 1 THEN 'CREATE'
        WHEN list_has_all(first(label_list) OVER claims, label_list) THEN 'REUSE'
        ELSE 'CONFLICT'
    END AS action
FROM requests r LEFT JOIN matches USING (submission_id)
WHERE submission_id NOT IN (SELECT run_id FROM run_outcomes)
WINDOW claims AS (PARTITION BY namespace, pod_name, match_count ORDER BY submission_id)
